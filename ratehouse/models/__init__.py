"""Models fitted to the current rates: forecasts, clusters, peers and common cycles."""
