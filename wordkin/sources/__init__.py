"""Readers and writers for corpora, scores, rankings and incrementally maintained tables."""
