"""Case flow, stock, billing and invoice reconciliation for project cargo, on Apache Spark."""

__version__ = "0.1.0"
