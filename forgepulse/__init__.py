"""Collect, load and analyse the activity events of a code-hosting site with Spark."""

__version__ = "0.1.0"
