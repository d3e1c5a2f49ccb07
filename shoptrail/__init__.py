"""Clickstream analytics for e-commerce sites on Apache Spark."""

__version__ = "0.1.0"
