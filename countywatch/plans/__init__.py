"""End-to-end jobs, and their intermediate steps as standalone queries."""
