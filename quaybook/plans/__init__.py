"""Named queries. Each takes a SparkSession and a data directory and applies operators to tables without publishing.

The `sql` directory contains equivalent plain SQL queries, which the tests use to verify the results.
"""
