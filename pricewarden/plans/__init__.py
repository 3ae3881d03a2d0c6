"""Batch jobs, organised by domain.

Each domain's ``duckdb_sql`` module provides single-node SQL reference implementations of its jobs,
where they can be expressed in SQL. The tests compare job output against them.
"""
