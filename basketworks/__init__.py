"""A retail order warehouse and market-basket analysis on Spark."""

__version__ = "0.1.0"
