"""Spark jobs for web logs, airports, air quality, trades, order books and page graphs."""

__version__ = "0.1.0"
