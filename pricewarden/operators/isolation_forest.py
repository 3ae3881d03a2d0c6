"""Per-group isolation forests, either fitted and scored in one pass or saved for later scoring."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pricewarden import policy
from pricewarden.functions.numeric import SCALE_EPSILON
from pricewarden.kernels.arrays import FeatureSpace, group_sorted_batches
from pricewarden.kernels.forest import Forest, sample_per_tree, fit, score
from pricewarden.operators.blocks import cogroup_in_blocks
from pricewarden.operators.groups import Groups
from pricewarden.operators.keyed import top_n_per_key
from pricewarden.operators.outliers import Detector, GroupScorer
from pricewarden.operators.statistics import compute_hot_key_tail_stats, tail_columns
from pricewarden.sources.scratch import materialize


@dataclass(frozen=True)
class IsolationForest(Detector):
    """Outlier detector that scores a point higher the fewer random splits it takes to isolate it.

    Results are independent of row order and of how a group is partitioned across tasks.
    """

    trees: int = policy.FOREST_NUM_TREES
    sample: int = policy.FOREST_SAMPLE_SIZE
    seed: int = policy.FOREST_SEED

    score_column = "raw_score"

    def in_task(self) -> GroupScorer:
        params = asdict(self)

        def score_group(
            points: np.ndarray, ids: np.ndarray, n_train: int, group_key: object
        ):
            forest, scores = fit(
                points[:n_train], group_key, ids=ids[:n_train], **params
            )
            return scores if n_train == len(points) else score(forest, points)

        return score_group

    def across_tasks(self, df: DataFrame, key: str, space: FeatureSpace) -> DataFrame:
        sampled_df = self._drawn(df.where("fitted"), key, space)
        return self.apply(self._grow(sampled_df, key, space), df, key, space)

    def scaled_score(self) -> Column:
        """Min-max scale the score so that each group's highest score maps to exactly 1."""
        low, high, _ = map(col, tail_columns(self.score_column))
        return 1 - (high - col(self.score_column)) / (high - low + SCALE_EPSILON)

    def fit(
        self,
        groups: Groups,
        space: FeatureSpace,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per group with its fitted ``forest`` and outlier threshold, ``cutoff``.

        ``passthrough_columns`` must be constant within a group and are included in the output.
        """
        key = groups.key

        def fit_hot_groups(df: DataFrame) -> DataFrame:
            df = materialize(df)
            forests = materialize(
                self._grow(self._drawn(df, key, space), key, space, passthrough_columns)
            )
            # The cutoff must be computed from all of the group's rows, not just the sample.
            scored_df = materialize(
                self.apply(forests, df.drop(*passthrough_columns), key, space)
            )
            tail_stats_df = compute_hot_key_tail_stats(
                groups, scored_df, self.score_column, policy.FLAG_QUANTILE
            )
            cutoff = col(tail_columns(self.score_column).cutoff).alias("cutoff")
            return forests.drop("cutoff").join(tail_stats_df.select(key, cutoff), key)

        points = groups.select(
            key, space.id_column, *space.features, *passthrough_columns
        )
        return points.map(
            lambda df: self._grow(df, key, space, passthrough_columns), fit_hot_groups
        ).rows()

    def apply(
        self, forests: DataFrame, df: DataFrame, key: str, space: FeatureSpace
    ) -> DataFrame:
        """Score materialized rows with their group's forest. Groups without one are dropped."""
        score_column = self.score_column

        def score_block(block: pa.Table, model: pa.Table) -> pa.Table:
            forest = Forest.from_bytes(model["forest"][0].as_py())
            return block.append_column(
                score_column, [score(forest, space.points(block))]
            )

        schema = f"{df.schema.toDDL()}, {score_column} double"
        models = forests.select(key, "forest")
        return cogroup_in_blocks(
            df, models, [key], space.id_column, score_block, schema
        )

    def _drawn(self, df: DataFrame, key: str, space: FeatureSpace) -> DataFrame:
        """Return exactly the rows that the trees sample.

        Each partition is sampled locally, then the top-ranked candidates per tree are kept.
        """
        params = asdict(self)
        schema = f"{df.schema.toDDL()}, tree bigint, lot bigint"

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group_key, group_batches in group_sorted_batches(batches, key):
                reservoir = []
                for batch in group_batches:
                    candidates = pa.Table.from_batches([*reservoir, batch])
                    row_indices, priorities = sample_per_tree(
                        space.ids(candidates), group_key, **params
                    )
                    reservoir = candidates.take(np.unique(row_indices)).to_batches()
                tree_ids = np.indices(row_indices.shape)[0].ravel()
                sampled = candidates.take(row_indices.ravel()).append_column(
                    "tree", [tree_ids]
                )
                yield from sampled.append_column(
                    "lot", [priorities.ravel()]
                ).to_batches()

        local_samples_df = df.sortWithinPartitions(key).mapInArrow(
            sample_partition, schema
        )
        sampled_df = top_n_per_key(
            local_samples_df, [key, "tree"], ["lot"], self.sample, "rank"
        )
        return sampled_df.select(df.columns).dropDuplicates([key, space.id_column])

    def _grow(
        self,
        df: DataFrame,
        key: str,
        space: FeatureSpace,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        params = asdict(self)
        quantile = policy.FLAG_QUANTILE

        def fit_group(group: pa.Table) -> pa.Table:
            group = group.sort_by(space.id_column)
            points = space.points(group)
            ids = space.ids(group)
            forest, scores = fit(points, group[key][0].as_py(), ids=ids, **params)
            model = group.select([key, *passthrough_columns]).slice(0, 1)
            model = model.append_column("forest", [[forest.to_bytes()]])
            return model.append_column("cutoff", [[np.quantile(scores, quantile)]])

        schema = f"{df.select(key, *passthrough_columns).schema.toDDL()}, forest binary, cutoff double"
        points = df.select(key, space.id_column, *space.features, *passthrough_columns)
        return points.groupBy(key).applyInArrow(fit_group, schema)


FOREST = IsolationForest()
