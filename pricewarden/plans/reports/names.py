"""Register the stored tables and dashboard views in the session catalog for ad hoc SQL."""

import logging
import threading
from contextlib import AbstractContextManager
from weakref import WeakValueDictionary

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewarden.operators.keyed import union_all
from pricewarden.plans.detection.findings import append_new_breaches
from pricewarden.plans.features.trailing import compute_features
from pricewarden.plans.loading.funds import load_funds
from pricewarden.plans.loading.layout import cluster_prices
from pricewarden.plans.loading.lifecycle import RESET_WORD, create_store, reset_store
from pricewarden.plans.loading.prices import load_prices
from pricewarden.plans.rationales.writing import write_rationales
from pricewarden.plans.reports.dashboard import VIEWS, publish_views
from pricewarden.sources.schemas import CORE_TABLES, FINDINGS, FUNDS, PRICES
from pricewarden.sources.scratch import materialize
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Folder, Source

log = logging.getLogger(__name__)

# Row counts that summarize pipeline progress: table or view -> measure name -> SQL predicate.
MEASURES = {
    FUNDS: {"funds": "true"},
    PRICES: {
        "prices": "true",
        "negative_navs": "nav_value < 0",
        "injected": "is_injected_anomaly",
        "features": "rolling_volatility IS NOT NULL",
    },
    FINDINGS: {
        "findings": "true",
        "breaches": "is_breach",
        "rationales": "llm_rationale IS NOT NULL",
    },
    **{view: {view: "true"} for view in VIEWS},
}


class StoreNames(AbstractContextManager):
    """Keeps the three tables and four views of the store at ``root`` registered as temp views.

    Writes from this process are visible as soon as they commit, and writes from other processes
    within ``poll_seconds``. A running query keeps the snapshot it started with. If a table is
    missing, its temp view and the dashboard views are dropped, so a reset drops all seven. A
    session registers one store at a time, until ``close``.
    """

    _of_session: WeakValueDictionary[int, "StoreNames"] = WeakValueDictionary()

    def __init__(
        self, spark: SparkSession, root: Folder, poll_seconds: float | None = 2.0
    ):
        if previous := self._of_session.get(id(spark)):
            previous.close()
        self._of_session[id(spark)] = self
        self._spark = spark
        self._store = Store(spark, root, inputs={})
        self._shown = dict.fromkeys(CORE_TABLES, 0)
        self._lock = threading.Lock()
        self._closed = threading.Event()
        self._unwatch = self._store.watch(self._on_write)
        self._renew()
        if poll_seconds:
            threading.Thread(
                target=self._poll, args=[poll_seconds], daemon=True
            ).start()

    def close(self) -> None:
        """Stop watching the store and drop its temp views, leaving the data intact."""
        if not self._closed.is_set():
            self._closed.set()
            self._unwatch()
            self._renew()

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def _on_write(self, table: str) -> None:
        if table in CORE_TABLES:
            self._renew_or_warn()

    def _poll(self, interval_seconds: float) -> None:
        while not self._closed.wait(interval_seconds) and self._spark.sparkContext._jsc:
            self._renew_or_warn()

    def _renew_or_warn(self) -> None:
        """Refresh the views, logging Spark errors so they don't fail the writer or stop polling."""
        try:
            self._renew()
        except (Py4JError, PySparkException) as error:
            log.warning(
                "the names of %s could not be renewed: %s", self._store.root, error
            )

    def _renew(self) -> None:
        with self._lock:
            is_open = not self._closed.is_set()
            versions = {
                name: self._store.version(name) if is_open else 0
                for name in CORE_TABLES
            }
            if versions == self._shown:
                return
            for name in (
                name for name in CORE_TABLES if versions[name] != self._shown[name]
            ):
                if versions[name]:
                    self._store[name].createOrReplaceTempView(name)
                else:
                    self._spark.catalog.dropTempView(name)
            if all(versions.values()):
                publish_views(
                    self._spark, {name: self._spark.table(name) for name in CORE_TABLES}
                )
            elif all(self._shown.values()):
                for view in VIEWS:
                    self._spark.catalog.dropTempView(view)
            self._shown = versions


def query_store(
    spark: SparkSession, source: Source, sql: str | None = None
) -> DataFrame:
    """Run a SQL query on the store's tables and views; defaults to ``count_catalog_measures``."""
    store = Store.of(spark, source)
    if store is not source:
        create_store(spark, store)
    with StoreNames(spark, store.root, poll_seconds=None):
        return spark.sql(sql) if sql else count_catalog_measures(spark)


def count_catalog_measures(spark: SparkSession) -> DataFrame:
    """Count ``MEASURES`` via the session catalog; ``observed`` is null if the view is missing."""

    def build_query(name: str, predicates: dict[str, str]) -> str:
        if not spark.catalog.tableExists(name):
            null_counts = ", ".join(
                f"'{measure}', CAST(NULL AS BIGINT)" for measure in predicates
            )
            return f"SELECT map({null_counts}) AS counts"
        counts = ", ".join(
            f"'{measure}', count_if({expr})" for measure, expr in predicates.items()
        )
        return f"SELECT map({counts}) AS counts FROM {name}"

    union_query = " UNION ALL ".join(build_query(*entry) for entry in MEASURES.items())
    return spark.sql(
        f"SELECT explode(counts) AS (measure, observed) FROM ({union_query})"
    )


def simulate_catalog_queries(spark: SparkSession, source: Source) -> DataFrame:
    """Show the catalog counts an analyst sees while jobs run on a copy of the tables.

    Stage 1 is the new store, stage 2 follows the loads, features, breaches and rationales, and
    stage 3 follows a reset. A single ``StoreNames`` instance serves all stages.
    """
    store = Store.scratch(spark, source)
    create_store(spark, store)
    cluster_prices(spark, store)

    def snapshot_counts(stage: int) -> DataFrame:
        return materialize(
            count_catalog_measures(spark).select(lit(stage).alias("stage"), "*")
        )

    with StoreNames(spark, store.root):
        snapshots = [snapshot_counts(1)]
        for job in (load_funds, load_prices, compute_features, append_new_breaches):
            job(spark, store)
        write_rationales(spark, store)
        snapshots.append(snapshot_counts(2))
        reset_store(spark, store, RESET_WORD)
        return union_all([*snapshots, snapshot_counts(3)])
