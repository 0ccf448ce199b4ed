"""Data quality checks for the inputs, the endpoints and the warehouse."""
