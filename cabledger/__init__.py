"""Ride-event processing on Spark: validation, streaming, archiving and daily driver revenue aggregation."""

__version__ = "0.2.0"
