"""Structured Streaming jobs that incrementally update tables as event, revision or stock files arrive.

Each job has a class that streams from a directory and a function that replays a stored table through
it. The `sql` directory defines the expected final results in plain SQL, which the tests use as a reference.
"""
