"""Spark analytics for blockchain token transfers: search, address features, rankings and graphs."""

__version__ = "0.1.0"
