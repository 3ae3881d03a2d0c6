"""Outlier scoring with models that are fitted separately for each group."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pricewarden import policy
from pricewarden.functions.numeric import min_max_scale
from pricewarden.kernels.arrays import FeatureSpace
from pricewarden.operators.groups import Groups
from pricewarden.operators.statistics import compute_hot_key_tail_stats, tail_columns
from pricewarden.sources.scratch import materialize

# Scores a group given its points, their ids, the number of leading rows to fit on, and its key.
GroupScorer = Callable[[np.ndarray, np.ndarray, int, object], np.ndarray]


class Detector(ABC):
    """An outlier model that scores a small group in one task and a hot group across many."""

    score_column: str
    # Margin by which a score must exceed the group's cutoff to be flagged.
    flag_margin = 0.0

    @abstractmethod
    def in_task(self) -> GroupScorer:
        """Return the function that scores a small group within a single task."""

    @abstractmethod
    def across_tasks(self, df: DataFrame, key: str, space: FeatureSpace) -> DataFrame:
        """Add the score to materialized hot-group rows, fitting on those marked ``fitted``."""

    def is_flagged(self) -> Column:
        """Return true for ``with_outlier_scores`` output rows scoring above the group's cutoff."""
        cutoff = tail_columns(self.score_column).cutoff
        return col(self.score_column) - col(cutoff) > self.flag_margin

    def scaled_score(self) -> Column:
        """Min-max scale the score from ``with_outlier_scores`` to [0, 1] within its group."""
        tail = tail_columns(self.score_column)
        return min_max_scale(self.score_column, tail.low, tail.high)


def with_outlier_scores(
    groups: Groups,
    space: FeatureSpace,
    detectors: Sequence[Detector],
    fitted: Column | None = None,
    quantile: float = policy.FLAG_QUANTILE,
) -> DataFrame:
    """Add each detector's score, along with its per-group minimum, maximum and quantile.

    The models and these ``tail_columns`` use only the rows matching ``fitted`` (all by default).
    Small groups are scored by all detectors in a single Python UDF pass.
    """
    key = groups.key

    def score_hot_groups(df: DataFrame) -> DataFrame:
        df = materialize(df)
        for detector in detectors:
            df = materialize(detector.across_tasks(df, key, space))
        train_df = df.where("fitted")
        for detector in detectors:
            df = df.join(
                compute_hot_key_tail_stats(
                    groups, train_df, detector.score_column, quantile
                ),
                key,
            )
        return df

    input_groups = groups.with_columns(fitted=lit(True) if fitted is None else fitted)
    scored_groups = input_groups.map(
        lambda df: _score_small_groups(df, key, space, detectors, quantile),
        score_hot_groups,
    )
    return scored_groups.rows().drop("fitted")


def _score_small_groups(
    df: DataFrame,
    key: str,
    space: FeatureSpace,
    detectors: Sequence[Detector],
    quantile: float,
) -> DataFrame:
    scorers = [detector.in_task() for detector in detectors]
    score_columns = [
        name
        for detector in detectors
        for name in (detector.score_column, *tail_columns(detector.score_column))
    ]

    def score_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("fitted", "descending"), (space.id_column, "ascending")]
        )
        points = space.points(group)
        n_train = np.count_nonzero(group["fitted"].to_numpy())
        columns = group.columns
        for scorer in scorers:
            scores = scorer(points, space.ids(group), n_train, group[key][0].as_py())
            tail_stats = np.quantile(scores[:n_train], [0, 1, quantile])
            columns += [scores, *(np.full(len(scores), value) for value in tail_stats)]
        return pa.table(columns, names=group.column_names + score_columns)

    schema = ", ".join(
        [df.schema.toDDL(), *(f"{name} double" for name in score_columns)]
    )
    return df.groupBy(key).applyInArrow(score_group, schema)
