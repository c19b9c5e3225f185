"""Structured Streaming jobs.

Files arrive in ``landing_dir``, which defaults to the input table's directory. Each job processes
the files added since its last run in multiple micro-batches and returns its output table.

Checkpoints are stored in the warehouse alongside the tables, so a run with the same
``warehouse_dir`` resumes where the last one stopped. Batch writes are idempotent, and no job sets
a watermark, so late-arriving rows are always included.
"""
