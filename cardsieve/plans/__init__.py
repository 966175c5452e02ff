"""Named queries: each takes a session and a folder of Parquet tables, and returns a DataFrame.

A query that wraps a job runs it in a new working directory and returns the output it wrote.
Queries that can be expressed in SQL have an equivalent DuckDB statement stored alongside them
under the same name; ``cardsieve.plans.statements`` loads it.
"""
