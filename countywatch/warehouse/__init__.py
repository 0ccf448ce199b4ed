"""The five-table star schema, its overview and the jobs that load them."""
