"""Batch jobs. Each takes a SparkSession and a data source, and returns a DataFrame.

The `.sql` file next to a job is an independent reference implementation in DuckDB SQL; the tests compare the two.
"""
