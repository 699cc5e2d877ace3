"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory holds the tables defined in `guestlist.sources.datasets`. Queries that write output use a new
workspace under ``spark.checkpoint.dir`` and return the data read back from it.

The ``.sql`` files next to each ``queries.py`` define the expected results in DuckDB SQL for the tests.
"""
