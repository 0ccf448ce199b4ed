"""Ingestion jobs that convert endpoint responses and landed files to cleaned CSV."""
