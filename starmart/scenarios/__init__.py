"""End-to-end scenarios that run the load jobs in a scratch directory and return the data they wrote.

Use them to preview a job's output for a directory of extracts before running it against the production
warehouse. Each module has a matching ``<name>_sql`` module with DuckDB SQL reference queries for the same
results, and the tests compare the two.
"""
