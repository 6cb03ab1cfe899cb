"""Query plan utilities that bound resource usage on large, skewed data and tolerate executor failures."""
