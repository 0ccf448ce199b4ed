"""Readers and writers for input tables, HTTP endpoints, directories, CSV, JSON and JDBC."""
