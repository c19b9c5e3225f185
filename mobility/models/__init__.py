"""Models for demand, fares, the hourly fare index and clustering."""
