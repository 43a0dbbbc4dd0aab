"""Models trained on price history: shapes, regimes, signal outcomes and co-movement."""
