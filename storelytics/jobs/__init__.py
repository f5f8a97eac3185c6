"""Batch jobs that load, clean and maintain tables.

Jobs that write data take an `output` directory and write each table to a subdirectory. The default
is a new directory under `spark.checkpoint.dir`. Source data is never modified, and any job can be
interrupted and safely rerun with the same `output`.
"""
