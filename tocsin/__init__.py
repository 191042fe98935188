"""Tocsin: load, summarize and classify multi-label emergency messages on Spark."""

__version__ = "0.1.0"
