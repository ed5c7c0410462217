"""Capture, normalise, store, export and monitor public procurement notices with Apache Spark."""

__version__ = "0.1.0"
