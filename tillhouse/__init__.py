"""Tillhouse: a retail sales warehouse on Spark, from CSV files and JSON streams to star schemas and marts."""

__version__ = "0.1.0"
