"""Spark jobs that restate countries' economic figures in gold."""

__version__ = "0.1.0"
