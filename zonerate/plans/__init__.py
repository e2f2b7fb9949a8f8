"""Whole jobs over a folder of stored tables: one function per job, each
taking (spark, root) and returning a DataFrame."""
