import threading
import time

import pytest

from pricewarden.session import run_concurrently

SCHEDULER_POOL_KEY = "spark.scheduler.pool"


def test_actions_run_concurrently_inherit_scheduler_pool_and_return_in_order(spark):
    barrier = threading.Barrier(2, timeout=60)
    context = spark.sparkContext

    def count(num_rows: int) -> tuple[int, str]:
        barrier.wait()
        return spark.range(num_rows).count(), context.getLocalProperty(
            SCHEDULER_POOL_KEY
        )

    context.setLocalProperty(SCHEDULER_POOL_KEY, "daily")
    try:
        assert run_concurrently(spark, lambda: count(5), lambda: count(2)) == [
            (5, "daily"),
            (2, "daily"),
        ]
    finally:
        context.setLocalProperty(SCHEDULER_POOL_KEY, None)


def test_error_is_raised_only_after_other_actions_finish(spark):
    finished = threading.Event()

    def slow_action() -> None:
        time.sleep(0.3)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished.is_set()
