"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. All but the last stage return the columns of ``docs``. Null
text is treated as empty and stays null, and every stage accepts an empty table. Text is never
truncated. Extra columns pass through unchanged, regardless of name, until the last stage drops
them. See each operator's docstring for how it handles null ids, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from pricewarden.llm.columns import null_to_empty
from pricewarden.llm.decontamination import drop_contaminated
from pricewarden.llm.near_duplicates import drop_near_duplicates
from pricewarden.llm.personal_data import fit_span_model, redact
from pricewarden.llm.queries import fit_toxicity_on_train_split
from pricewarden.llm.sentence_pieces import read_model, with_round_trip
from pricewarden.llm.tables import read_corpus_table, write_table
from pricewarden.llm.toxicity import drop_toxic
from pricewarden.sources.scratch import new_scratch_path


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the confirmed toxic documents."""
    return drop_toxic(
        docs,
        fit_toxicity_on_train_split(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact(docs, fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``n_tokens`` and ``ids``, and whether the round trip is lossless."""
    return with_round_trip(docs, read_model()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == null_to_empty()).alias("lossless"),
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result at ``<output_dir>/<name>``.

    ``output_dir`` defaults to a new directory in the shared scratch space.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
