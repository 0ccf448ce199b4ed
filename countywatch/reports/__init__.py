"""User-facing warehouse reports with filtering, sorting and row limits."""
