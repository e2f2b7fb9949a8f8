"""Column expressions shared by the jobs (no Python UDFs)."""
