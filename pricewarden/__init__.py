"""Surveillance of daily fund prices on Spark.

Every job is a function ``job(spark, source)`` that returns a DataFrame; ``pricewarden.jobs`` lists
them. The source is a directory of Parquet tables, a mapping of table names to DataFrames, or a
``Store`` that persists the tables the jobs write.
"""

from pricewarden.session import build_session
from pricewarden.sources.store import Store

__all__ = ["Store", "build_session"]
