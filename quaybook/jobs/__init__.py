"""Batch jobs. Each reads a data directory, writes tables to `out_dir` and returns its main result.

Without `out_dir`, a job writes to a new directory under `spark.checkpoint.dir`, which is useful for trial runs.
The `sql` directory contains the reference SQL that the tests compare the main results against.
"""
