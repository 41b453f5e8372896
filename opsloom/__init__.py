"""Spark jobs for operational data: records, documents, requests, logs, metrics and inventories."""

__version__ = "0.1.0"
