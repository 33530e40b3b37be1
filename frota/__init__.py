"""Spark pipelines for vehicle prices, theft risk and insurance cost, from landing to gold."""

__version__ = "0.1.0"
