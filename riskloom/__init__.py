"""Bank-transaction fraud and risk analytics on Apache Spark."""

__version__ = "0.1.0"
