"""Keyword analytics and tabular classification as Spark jobs."""

__version__ = "0.1.0"
