"""Pack token ids into fixed-length training sequences using best-fit-decreasing bin packing.

Only documents longer than a sequence are split, and no tokens are dropped. The output is a Parquet
table with one row per matrix, keyed by ``(pool, matrix)``. Three of its columns hold ``.npy`` files:

- ``input_ids``: the right-padded sequences;
- ``position_ids``: positions of the same shape, reset to 0 at the start of each segment;
- ``cu_seqlens``: the cumulative segment lengths over the flattened matrix, from 0 to its size, as
  expected by variable-length attention. A sequence's padding counts as a separate segment.

``segments`` records the location of each document chunk in the matrix.
"""

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewarden.functions.numeric import bind_once
from pricewarden.kernels.arrays import group_sorted_batches
from pricewarden.llm.columns import null_to_empty
from pricewarden.llm.kernels.matrices import MatrixLayout, extract_segment_ids
from pricewarden.llm.sentence_pieces import with_token_ids
from pricewarden.llm.tables import write_table
from pricewarden.sources.tables import Folder

# Bytes of text packed together: thousands of documents, enough to leave almost no padding.
POOL_BYTES = 8 << 20
# Maximum token ids that a task packs at once, to within one sequence. Each id takes four bytes.
IDS_PER_BATCH = 8 << 20

_SEGMENT_SCHEMA = "doc_id bigint, piece int, row int, offset int, length int"
_MATRIX_SCHEMA = (
    "pool int, matrix int, input_ids binary, position_ids binary, cu_seqlens binary, "
    f"segments array<struct<{_SEGMENT_SCHEMA}>>"
)


def pack_token_ids(
    tokenized_docs: DataFrame,
    num_pools: int,
    layout: MatrixLayout,
    lot_ids: int = IDS_PER_BATCH,
) -> DataFrame:
    """Pack ``(doc_id, ids)`` into matrices with a single shuffle.

    Documents are split into sequence-length chunks plus a remainder. Chunks are hash-partitioned
    into ``num_pools`` pools, so even one very large document is distributed. Spark sorts each pool
    by that hash, and the pool is packed in batches of ``lot_ids`` tokens. Ties in length are broken
    by document id and then by content hash, so the result is independent of the input's order and
    partitioning.

    Null or empty ``ids`` produce no segments. Duplicate rows and rows with a null ``doc_id`` are
    packed like any other. Other columns are ignored, and empty input produces no matrices.
    """
    schema = to_arrow_schema(StructType.fromDDL(_MATRIX_SCHEMA))

    def rebatch_by_token_count(
        pool_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.Table]:
        def assign_batch_ids() -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for batch in pool_batches:
                end_offsets = (
                    token_offset
                    + pc.list_value_length(batch["ids"]).to_numpy().cumsum()
                )
                yield batch.append_column("lot", (end_offsets - 1) // lot_ids)
                token_offset = end_offsets[-1]

        return (
            pa.Table.from_batches(batches)
            for _, batches in group_sorted_batches(assign_batch_ids(), "lot")
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in group_sorted_batches(batches, "pool"):
            matrices = itertools.chain.from_iterable(
                map(layout.pack, rebatch_by_token_count(pool_batches))
            )
            for matrix_id, matrix in enumerate(matrices):
                row = {"pool": pool_id, "matrix": matrix_id, **matrix}
                yield pa.RecordBatch.from_pylist([row], schema)

    def split_into_chunks(ids: Column) -> Column:
        starts = sequence(lit(1), size(ids), lit(layout.length))
        chunks = transform(starts, lambda start: F.slice(ids, start, layout.length))
        return when(size(ids) > layout.length, chunks).when(size(ids) > 0, array(ids))

    chunks = posexplode(
        bind_once(col("ids").cast("array<int>"), split_into_chunks)
    ).alias("piece", "ids")
    # Pools are few and large, so assign them to partitions round-robin; hashing would cause skew.
    shuffle_partitions = int(
        tokenized_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        tokenized_docs.select(col("doc_id").cast("long").alias("doc_id"), chunks)
        .withColumn("draw", xxhash64("doc_id", "piece", "ids"))
        .withColumn("pool", pmod("draw", lit(num_pools)).cast("int"))
        .repartitionById(min(num_pools, shuffle_partitions), "pool")
        .sortWithinPartitions("pool", "draw")
        .mapInArrow(pack_partition, _MATRIX_SCHEMA)
    )


def write_packed(
    docs: DataFrame,
    folder: Folder,
    model: bytes,
    sequence_length: int = 2048,
    pool_bytes: int = POOL_BYTES,
    verify: bool = False,
) -> DataFrame:
    """Tokenize full texts with a SentencePiece ``model``, pack them and write them to a new folder.

    The model's EOS token is appended to every document, so null and empty texts take one token.
    ``verify`` is passed to ``with_token_ids``. Return the matrices read back from the folder.
    """
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    layout = MatrixLayout(
        sequence_length,
        vocabulary_size=len(tokenizer),
        pad_id=max(tokenizer.pad_id(), 0),
    )
    texts = docs.select("doc_id", "text")
    total_bytes = texts.agg(F.sum(octet_length(null_to_empty()) + 1)).first()[0] or 1
    ids_with_eos = concat("ids", array(lit(tokenizer.eos_id())))
    tokenized_docs = with_token_ids(texts, model, verify).withColumn(
        "ids", ids_with_eos
    )
    return write_table(
        pack_token_ids(tokenized_docs, math.ceil(total_bytes / pool_bytes), layout),
        folder,
    )


def unpack_segments(matrices: DataFrame) -> DataFrame:
    """Return one row per segment; concatenating ``ids`` in ``piece`` order restores each document."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pool_id, matrix_id, input_ids, segment_list in zip(
                *batch.columns, strict=True
            ):
                segments = pa.RecordBatch.from_struct_array(segment_list.values)
                yield (
                    segments.append_column("pool", pa.repeat(pool_id, len(segments)))
                    .append_column("matrix", pa.repeat(matrix_id, len(segments)))
                    .append_column(
                        "ids", extract_segment_ids(input_ids.as_py(), segments)
                    )
                )

    projected = matrices.select("pool", "matrix", "input_ids", "segments")
    return projected.mapInArrow(
        unpack_partition, f"{_SEGMENT_SCHEMA}, pool int, matrix int, ids array<int>"
    )
