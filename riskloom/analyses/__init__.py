"""Batch analyses of the warehouse, from baseline metrics to risk scores and recommended actions."""
