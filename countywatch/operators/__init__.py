"""Generic DataFrame operators with no enforcement or wage domain logic."""
