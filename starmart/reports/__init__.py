"""Read-only reports. Each takes a SparkSession and the extracts directory, and returns a DataFrame.

Unless noted otherwise, reports use the latest row for each id. Each report module has a companion
``<name>_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
