"""Simulate crashes to verify that a run recovers on the deployment's own file system."""

from pyspark.sql import DataFrame, SparkSession

from pricewarden.plans.surveillance.run import (
    StepFailed,
    compute_fund_totals,
    surveillance_run,
)
from pricewarden.sources.schemas import FINDINGS
from pricewarden.sources.scratch import new_scratch_path
from pricewarden.sources.store import SUCCESS_OPTION, Store
from pricewarden.sources.tables import Source


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


class CrashAfterInjection(Store):
    """Crashes after the injected errors are committed but before the step is checkpointed."""

    def mark(self, name: str, label: str) -> None:
        if label.endswith(".inject_errors"):
            raise SimulatedCrash("rehearsed stop before the step is recorded")
        super().mark(name, label)


class CrashWhileWritingFindings(Store):
    """Crashes after new findings files are written but before their success marker is."""

    def write_files(self, df: DataFrame, path: str) -> None:
        if path.startswith(f"{self.root}/{FINDINGS}/"):
            df.write.option(SUCCESS_OPTION, "false").parquet(path)
            raise SimulatedCrash("rehearsed stop in the middle of a write")
        super().write_files(df, path)


def simulate_restart(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Crash a run at its two riskiest failure points, restart it each time and let it finish.

    The run uses a new store, under ``root`` or in scratch space. Returns that store's per-fund
    totals, which match those of an uninterrupted run.
    """
    root = root or new_scratch_path(spark, "store")
    for store_cls in (CrashAfterInjection, CrashWhileWritingFindings):
        try:
            surveillance_run(spark, store_cls(spark, root, source))
        except StepFailed as error:
            if not isinstance(error.__cause__, SimulatedCrash):
                raise
        else:
            raise RuntimeError(f"the run did not stop; {root} must be a new store")
    store = Store(spark, root, source)
    surveillance_run(spark, store)
    return compute_fund_totals(store).drop("injected_rows", "findings")
