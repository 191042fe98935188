"""Reusable DataFrame transformations for building jobs, streams and plans."""
