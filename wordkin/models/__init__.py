"""Models trained on the corpus."""
