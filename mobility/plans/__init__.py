"""Batch jobs.

Every job takes a SparkSession and the directory of input tables, and returns its result as a
DataFrame. Jobs that write tables also take ``warehouse_dir``, which defaults to a new temporary
directory that exists for the lifetime of the Spark application.

Unless a job says otherwise, a trip is included only if its pickup falls in the month of its source
file, and rows are not deduplicated.
"""
