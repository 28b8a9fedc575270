"""The 100-point customer risk score: signals, the watchlist and downstream reports."""
