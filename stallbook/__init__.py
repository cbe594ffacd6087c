"""Spark jobs for the order warehouse and customer mart of a handmade-goods marketplace."""

__version__ = "0.1.0"
