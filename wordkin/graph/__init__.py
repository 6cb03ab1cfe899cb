"""Algorithms on the co-occurrence graph, where nodes are words and edges connect neighbouring words."""
