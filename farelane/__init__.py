"""Spark jobs that report on a bus network from its fare-card events."""

__version__ = "0.1.0"
