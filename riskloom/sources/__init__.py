"""Data I/O: table schemas, the warehouse, CSV exports and stored results."""
