"""Structured Streaming jobs that incrementally update corpora, scores, rankings and alerts."""
