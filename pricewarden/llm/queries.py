"""Queries that run each operator on a full table from a folder, with production parameters.

Large outputs such as ids and spans are reported as counts and digests, so that two runs can be
compared row by row. Files are written to the shared scratch directory.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from pricewarden.llm.columns import join_with_commas, null_to_empty
from pricewarden.llm.decontamination import with_benchmark_hits
from pricewarden.llm.filter_audit import (
    audit_filters,
    standard_filters,
    write_failing_ids,
)
from pricewarden.llm.near_duplicates import cluster_near_duplicates
from pricewarden.llm.packing import unpack_segments, write_packed
from pricewarden.llm.personal_data import fit_span_model, with_personal_spans
from pricewarden.llm.personal_data.kinds import RULE_BASED_KINDS
from pricewarden.llm.quality import fit_quality_model, with_quality
from pricewarden.llm.sentence_pieces import read_model, with_round_trip
from pricewarden.llm.sharding import shard_for_key, write_shards
from pricewarden.llm.spot_signatures import cluster_by_signatures
from pricewarden.llm.tables import read_corpus_table
from pricewarden.llm.toxicity import ToxicityModel, fit_from_labels, with_toxicity
from pricewarden.llm.warc_records import base32_sha1, get_warc_field
from pricewarden.llm.web_archive import archive_pages, extract_page_id, read_archive
from pricewarden.sources.scratch import new_scratch_path
from pricewarden.sources.tables import Folder

NUM_SHARDS = 8
_NUM_FOLDS = 5


def fingerprint_classes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their spot signatures."""
    return cluster_by_signatures(read_corpus_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster documents by word-level edit similarity."""
    return cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: Folder) -> DataFrame:
    """Encode and decode each document; return its token count and digests of both results."""
    return with_round_trip(
        read_corpus_table(spark, folder, "documents"), read_model()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(join_with_commas("ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Archive the pages, then read the archive back and return each WARC record's metadata."""
    archive_path = new_scratch_path(spark, "web-archive")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive_pages(read_corpus_table(spark, folder, "pages"), archive_path, now)
    return read_archive(spark, archive_path).select(
        extract_page_id(get_warc_field("record", "WARC-Record-ID")).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
        get_warc_field("record", "WARC-Type").alias("record_type"),
        extract_page_id(get_warc_field("record", "WARC-Refers-To")).alias("refers_to"),
        length("record").cast("long").alias("record_bytes"),
    )


def packed_segments(spark: SparkSession, folder: Folder) -> DataFrame:
    """Pack the documents into matrices, then read them back and return one row per segment."""
    docs = read_corpus_table(spark, folder, "documents")
    segments = unpack_segments(
        write_packed(docs, new_scratch_path(spark, "packed"), read_model())
    )
    return segments.withColumn("ids_xxhash64", xxhash64("ids")).drop("ids")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which no classifier trains on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0


def fit_toxicity_on_train_split(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier without the texts and labels of the held-out documents."""
    return fit_from_labels(docs.where(~held_out()), labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score every document's toxicity, and flag those that were held out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_toxicity_on_train_split(
        docs, read_corpus_table(spark, folder, "labels")
    )
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score every document's quality, and flag those that were held out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_quality_model(
        docs, read_corpus_table(spark, folder, "labels").where(~held_out())
    )
    scored = with_quality(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "weakness"
    )


def filter_interactions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report what the five standard filters remove, by source, filter order and step."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    failing_ids = write_failing_ids(
        docs, standard_filters(), new_scratch_path(spark, "filter-audit")
    )
    labeled_subsets = {
        "good_lost": labels.where("quality = 1"),
        "toxic_lost": labels.where("toxic = 1"),
    }
    return audit_filters(failing_ids, labeled_subsets)


def document_shards(spark: SparkSession, folder: Folder) -> DataFrame:
    """Shard the documents; return each one's location, and its shard if one more shard were added."""
    docs = read_corpus_table(spark, folder, "documents")
    return write_shards(docs, new_scratch_path(spark, "shards"), NUM_SHARDS).select(
        "doc_id",
        (octet_length(null_to_empty()).cast("long") + 1).alias("size"),
        crc32(null_to_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's spans as ``kind:start:end``, plus rule-based span counts and digest."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*names))

    def format_spans(spans: Column | str) -> Column:
        return join_with_commas(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        )

    docs = read_corpus_table(spark, folder, "documents")
    rule_based_names = [kind.name for kind in RULE_BASED_KINDS]
    return with_personal_spans(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in rule_based_names
        ),
        sha2(format_spans(filter_by_kind(*rule_based_names)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report each document's overlap with the benchmark: word counts, matched items and offsets."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_hits(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(join_with_commas("item_ids"), 256).alias("items_sha256"),
        "contaminated",
        join_with_commas(
            transform("spans", lambda s: concat_ws(":", s.start, s.end))
        ).alias("spans"),
    )
