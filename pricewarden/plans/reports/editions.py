"""Materialized dashboard that later sessions can read without recomputing it.

All four pages share the ``dashboard`` table: each row has a ``page`` name and holds its values in
the struct column of that name. A single write therefore replaces all pages atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from pricewarden.functions.numeric import null_to_zero
from pricewarden.operators.keyed import union_all
from pricewarden.plans.detection.findings import append_new_breaches
from pricewarden.plans.reports.dashboard import VIEWS, publish_views
from pricewarden.sources.schemas import CORE_TABLES, DASHBOARD
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source

# The column summed into each page's control total, for reconciliation with the source tables.
CONTROL_COLUMNS = dict(
    zip(VIEWS, ["is_breach", "breaches", "findings", "price_rows"], strict=True)
)


def publish_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite the stored dashboard with four pages computed from the same table snapshot.

    Returns each page's ``row_count`` and ``control_total``, as read back from the store.
    """
    store = Store.of(spark, source)
    pages = (
        page.select(lit(view).alias("page"), struct("*").alias(view))
        for view, page in publish_views(spark, store).items()
    )
    store.replace(DASHBOARD, union_all(pages))
    return union_all(
        page.select(
            lit(view).alias("page"),
            count("*").alias("row_count"),
            null_to_zero(F.sum(col(CONTROL_COLUMNS[view]).cast("long"))).alias(
                "control_total"
            ),
        )
        for view, page in open_dashboard(spark, store.root).items()
    )


def open_dashboard(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the last published pages from the store at ``root`` and register them as temp views."""
    dashboard = Store(spark, root, inputs={})[DASHBOARD]
    pages = {
        view: dashboard.where(col("page") == view).select(f"{view}.*") for view in VIEWS
    }
    for view, page in pages.items():
        page.createOrReplaceTempView(view)
    return pages


def simulate_dashboard_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Show how appending the missing breaches would change the dashboard, on a copy of the tables.

    Edition 1 is published before ``append_new_breaches`` and edition 2 after it.
    """
    store = Store.scratch(spark, source)
    for table in CORE_TABLES:
        store.replace(table, store[table])
    totals_before = publish_dashboard(spark, store)
    append_new_breaches(spark, store)
    editions = enumerate([totals_before, publish_dashboard(spark, store)], start=1)
    return union_all(
        totals.select(lit(n).alias("edition"), "*") for n, totals in editions
    )
