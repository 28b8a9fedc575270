"""Machine learning models for scoring, peer grouping and forecasting."""
