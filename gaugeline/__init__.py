"""Monitoring of machine metrics and web access logs on Apache Spark."""

__version__ = "0.1.0"
