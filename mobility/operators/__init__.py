"""Transformations on DataFrames and warehouse tables, used by the jobs."""
