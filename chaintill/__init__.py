"""Index, settle, report on and monitor the purchases of on-chain stores with Apache Spark."""

__version__ = "0.1.0"
