"""Sigma clipping: iteratively remove outliers by z-score and retest the remaining values."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from pricewarden.functions.numeric import null_to_false, stable_stddev_samp
from pricewarden.operators.groups import Groups
from pricewarden.operators.keyed import union_all
from pricewarden.operators.sizing import materialize_lookup_or_none
from pricewarden.operators.statistics import z_score
from pricewarden.sources.scratch import materialize


def find_clipped_outliers(
    groups: Groups, id_column: str, value_column: str, threshold: float
) -> DataFrame:
    """Return each group's outliers, with the ``round_no`` and ``z_score`` at which they were removed.

    Each round removes all values more than ``threshold`` sample standard deviations from the mean
    of the remaining values. Iteration stops when a round removes nothing.
    """
    key = groups.key
    value_groups = groups.select(key, id_column, value_column)
    schema = f"{value_groups.small.select(key, id_column).schema.toDDL()}, round_no int, z_score double"

    def clip_group(group: pa.Table) -> pa.Table:
        values = group[value_column].to_numpy()
        removal_round = np.zeros(len(values), np.int32)
        scores = np.zeros(len(values))
        remaining_idx = np.argsort(values)
        for round_no in itertools.count(1):
            remaining = values[remaining_idx]
            if len(remaining_idx) < 2 or remaining[0] == remaining[-1]:
                break
            scores[remaining_idx] = (remaining - remaining.mean()) / remaining.std(
                ddof=1
            )
            is_outlier = np.abs(scores[remaining_idx]) > threshold
            if not is_outlier.any():
                break
            removal_round[remaining_idx[is_outlier]], remaining_idx = (
                round_no,
                remaining_idx[~is_outlier],
            )
        result = group.select([key, id_column]).append_column(
            "round_no", [removal_round]
        )
        return result.append_column("z_score", [scores]).filter(removal_round > 0)

    return value_groups.map(
        lambda df: df.groupBy(key).applyInArrow(clip_group, schema),
        lambda df: _clip_distributed(df, key, value_column, threshold),
    ).rows()


def _clip_distributed(
    df: DataFrame, key: str, value_column: str, threshold: float
) -> DataFrame:
    """Sigma-clip with one aggregation per round, over only the groups that have not converged."""
    score = z_score(col(value_column)).alias("z_score")
    is_outlier = null_to_false(F.abs(score) > threshold)
    max_abs_score = greatest(
        *(F.abs(z_score(col(bound))) for bound in ("least", "greatest"))
    )
    outlier_dfs = [df.limit(0).withColumns({"round_no": lit(0), "z_score": lit(0.0)})]
    for round_no in itertools.count(1):
        df = materialize(df)
        stats_df = df.groupBy(key).agg(
            avg(value_column).alias("mean"),
            stable_stddev_samp(value_column).alias("deviation"),
            F.min(value_column).alias("least"),
            F.max(value_column).alias("greatest"),
        )
        unconverged_df = materialize_lookup_or_none(
            stats_df.where(max_abs_score > threshold).select(key, "mean", "deviation")
        )
        if unconverged_df is None:
            return union_all(outlier_dfs).drop(value_column)
        joined_df = df.join(unconverged_df, key)
        round_col = lit(round_no).alias("round_no")
        outlier_dfs.append(
            joined_df.where(is_outlier).select(*df.columns, round_col, score)
        )
        df = joined_df.where(~is_outlier).select(df.columns)
