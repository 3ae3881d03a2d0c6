"""An interpretable text quality classifier based on additive lookup tables.

The model sums one table entry per text signal, such as the uppercase ratio, and one for each of a
few pairwise interactions. See ``cyclic_boosting`` for how the tables are trained.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from pricewarden.llm.columns import null_to_empty, document_udf
from pricewarden.llm.cyclic_boosting import (
    DEFAULT_BOOSTING,
    Boosting,
    fit_additive_model,
)
from pricewarden.llm.kernels.lookup_tables import AdditiveModel, Term, sigmoid
from pricewarden.llm.kernels.text_signals import SignalExtractor, TextSignals
from pricewarden.llm.tables import sample_ids_by_hash
from pricewarden.sources.scratch import materialize
from pricewarden.sources.tables import create_literal_df

MAX_EXAMPLES = 50_000
DEFAULT_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> AdditiveModel:
    """Train on the documents in ``labels`` (``doc_id``, ``quality``), where 1 is good and 0 is bad.

    At most ``max_examples`` documents are sampled by id hash. Signals are extracted from the full
    texts without shuffling them, and only the signals are collected to the driver.

    Null text is treated as empty. Null ids and null labels are ignored. Duplicate ids count once
    and take the majority label, or 1 on a tie. Unless both classes are present, every text gets the
    same score: the smoothed fraction of good examples, or 0.5 if there are no examples.
    """
    majority_label = (avg(col("quality").cast("int")) >= 0.5).alias("good")
    doc_labels = labels.dropna(subset="quality").groupBy("doc_id").agg(majority_label)
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(
        materialize(sample_ids_by_hash(doc_labels, max_examples))
    )
    signals_udf = document_udf(lambda: SignalExtractor().signals, "array<double>")
    sample = (
        docs.select("doc_id", null_to_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .select("doc_id", "good", signals_udf("text").alias("signals"))
        .groupBy(F.hash("doc_id").alias("lot"), "doc_id", "good")
        .agg(F.max("signals").alias("signals"))
        .toArrow()
        .sort_by([("lot", "ascending"), ("doc_id", "ascending")])
    )
    features = (
        pc.list_flatten(sample["signals"])
        .to_numpy()
        .reshape(-1, len(TextSignals._fields))
    )
    return fit_additive_model(features, sample["good"].to_numpy(), boosting)


def score_quality(text: Column | str, model: AdditiveModel) -> Column:
    """Return the full text's ``score`` (0 to 1) and ``weakness``, its most negative term, if any."""
    term_names = [None, *map(_name, model.terms)]

    @arrow_udf("struct<score: double, weakness: string>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = SignalExtractor()
        for texts in filter(len, batches):
            contributions = model.contributions(
                np.array([extractor.signals(text.as_py()) for text in texts])
            )
            worst_indices = np.column_stack(
                [np.zeros(len(contributions)), contributions]
            ).argmin(axis=1)
            scores = sigmoid(model.intercept + contributions.sum(axis=1))
            columns = [
                pa.array(scores),
                pa.array(term_names, pa.string()).take(worst_indices),
            ]
            yield pa.StructArray.from_arrays(columns, ["score", "weakness"])

    return score_batches(null_to_empty(text))


def with_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score``, ``weakness`` and ``predicted``, which is 1 at or above the threshold.

    No shuffle is required. Texts are never truncated, null is scored as empty text, and existing
    columns with these names are overwritten.
    """
    quality = score_quality("text", model)
    predicted = (quality.score >= threshold).cast("int")
    return docs.withColumns(
        {"score": quality.score, "weakness": quality.weakness, "predicted": predicted}
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at or above the threshold, unchanged."""
    return docs.where(score_quality("text", model).score >= threshold)


def export_model_tables(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per lookup table entry, with the ``log_odds`` that its ``term`` contributes.

    An entry applies when the term's signals are greater than ``lows`` and at most ``highs``.
    """
    entries = [("intercept", [], [], model.intercept)]
    for term in model.terms:
        bin_edges = [[-np.inf, *edges.tolist(), np.inf] for edges in term.edges]
        for bin_indices, log_odds in np.ndenumerate(term.table):
            intervals = [
                edges[i : i + 2]
                for edges, i in zip(bin_edges, bin_indices, strict=True)
            ]
            entries.append((_name(term), *zip(*intervals, strict=True), log_odds))
    schema = "term string, lows array<double>, highs array<double>, log_odds double"
    return create_literal_df(spark, entries, schema)


def _name(term: Term) -> str:
    return " & ".join(TextSignals._fields[feature] for feature in term.features)
