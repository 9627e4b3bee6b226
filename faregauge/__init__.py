"""Ride-fare modelling, scoring and monitoring on Spark, for batch and streaming data."""

__version__ = "0.1.0"
