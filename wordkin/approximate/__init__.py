"""Sampling- and sketch-based estimates with error bounds."""
