"""Discover videos referenced by links and posts, collect their metadata and analyse both."""

__version__ = "0.1.0"
