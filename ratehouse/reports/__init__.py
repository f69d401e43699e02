"""Reports on downloads, data quality, load history and rates."""
