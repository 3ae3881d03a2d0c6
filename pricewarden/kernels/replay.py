"""Sequential replay of a long chain of planned errors, each applied on top of the previous ones."""

from collections.abc import Iterator

import pyarrow as pa

from pricewarden.kernels.arrays import group_sorted_batches
from pricewarden.policy import NAV_DECIMALS

FINAL_PRICES_SCHEMA = pa.schema(
    {"nav_id": pa.int64(), "nav_value": pa.float64(), "plan_idx": pa.int64()}
)


def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each fund's plan entries to its prices and yield the final prices.

    Rows must be sorted by fund, with its prices first and then its entries by ``plan_idx``. Each
    step rounds its result, so entries must be applied in order. Only one fund's prices are held in
    memory, regardless of how many entries it has.
    """
    for _, fund_batches in group_sorted_batches(batches, "fund_id"):
        nav_ids, navs, last_plan_idx = {}, {}, {}
        for batch in fund_batches:
            num_prices = batch["plan_idx"].null_count
            for day, nav_id, nav in _iter_tuples(
                batch[:num_prices], "day", "nav_id", "nav_value"
            ):
                nav_ids[day], navs[day] = nav_id, nav
            entries = _iter_tuples(
                batch[num_prices:], "plan_idx", "day", "length", "factor"
            )
            for plan_idx, day, length, factor in entries:
                nav = (
                    round(navs[day] * factor, NAV_DECIMALS)
                    if length == 1
                    else navs[day]
                )
                for affected_day in range(day, day + length):
                    navs[affected_day], last_plan_idx[affected_day] = nav, plan_idx
        columns = [
            [values[day] for day in nav_ids]
            for values in (nav_ids, navs, last_plan_idx)
        ]
        yield pa.record_batch(columns, schema=FINAL_PRICES_SCHEMA)


def _iter_tuples(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns),
        strict=True
    )
