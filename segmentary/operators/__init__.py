"""Encoders, nearest-centroid ranking, k-means, the map and scoring."""
