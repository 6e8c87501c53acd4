"""Named queries. Each takes a SparkSession and the input directory, and returns a DataFrame.

Each ``<name>_sql`` module holds DuckDB reference SQL for the queries in ``<name>`` that can be
expressed in SQL. The tests compare their results.
"""
