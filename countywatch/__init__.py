"""Spark pipelines to clean, store and analyse environmental enforcement and county wage data."""

__version__ = "0.1.0"
