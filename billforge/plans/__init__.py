"""Whole jobs: each function takes a session and the folder holding the
billing tables and returns the job's result DataFrame (lazily).

Beside the job modules lie ``.sql`` files: independent statements of what a
job returns, written for DuckDB over the same tables, used by the tests as an
oracle.
"""
