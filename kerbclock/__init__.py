"""Punctuality, waiting time and crowding analytics for polled bus arrival feeds, on Spark."""

__version__ = "0.1.0"
