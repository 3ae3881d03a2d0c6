import itertools

import numpy as np
import sentencepiece

from pricewarden.llm.kernels.best_fit import best_fit_decreasing
from pricewarden.llm.kernels.matrices import MatrixLayout, from_npy_bytes
from pricewarden.llm.packing import pack_token_ids, unpack_segments, write_packed
from pricewarden.llm.sentence_pieces import read_model
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, needs_tokenizer, prose
from tests.support import index_by_key, group_by_key, collect_rows, settings

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


def test_best_fit_decreasing_matches_linear_search():
    rng = np.random.default_rng(0)
    for capacity in (1, 7, 64, 100):
        lengths, free_space = rng.integers(1, capacity + 1, 300), []
        for length in sorted(lengths, reverse=True):
            best_fit = min(
                (space for space in free_space if space >= length), default=None
            )
            if best_fit is not None:
                free_space.remove(best_fit)
            free_space.append((best_fit or capacity) - length)
        rows, offsets = best_fit_decreasing(lengths, capacity)
        assert sorted(capacity - np.bincount(rows, lengths)) == sorted(free_space)
        cells = [
            (r, o + n)
            for r, o, size in zip(rows, offsets, lengths)
            for n in range(size)
        ]
        assert len(set(cells)) == len(cells) and max(offsets + lengths) <= capacity


def test_packed_matrix_matches_hand_computed_example(spark):
    rows = [(1, [1] * 8), (2, [2] * 3), (3, [3] * 3), (4, [4]), (5, []), (6, None)]
    (matrix,) = collect_rows(
        pack_token_ids(
            create_literal_df(spark, rows, ENCODED_SCHEMA), 1, MatrixLayout(6, pad_id=9)
        )
    )
    assert from_npy_bytes(matrix["input_ids"]).tolist() == [
        [1, 1, 1, 1, 1, 1],
        [2, 2, 2, 3, 3, 3],
        [1, 1, 4, 9, 9, 9],
    ]
    assert from_npy_bytes(matrix["position_ids"]).tolist() == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 0, 1, 2],
        [0, 1, 0, 0, 1, 2],
    ]
    assert from_npy_bytes(matrix["cu_seqlens"]).tolist() == [0, 6, 9, 12, 14, 15, 18]
    assert from_npy_bytes(matrix["input_ids"]).dtype == np.uint16


@needs_tokenizer
def test_write_packed_round_trips_documents(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 60_000),
        *(prose(n, n % 90) for n in range(600)),
    ]
    docs_df = documents(spark, enumerate(texts))
    matrices_df = write_packed(
        docs_df, tmp_path / "packed", read_model(), 128, pool_bytes=200_000
    )
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    segments = group_by_key(unpack_segments(matrices_df), "doc_id")
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or ""), tokenizer.eos_id()]
        chunks = [
            row["ids"] for row in sorted(segments[doc_id], key=lambda row: row["piece"])
        ]
        assert chunks == [list(chunk) for chunk in itertools.batched(ids, 128)]
    matrices_by_key = index_by_key(matrices_df, "pool", "matrix")
    total_cells = sum(
        from_npy_bytes(row["input_ids"]).size for row in matrices_by_key.values()
    )
    assert (
        sum(row["length"] for rows in segments.values() for row in rows)
        > 0.99 * total_cells
    )
    assert len({row["pool"] for row in segments[len(EDGE_CASE_TEXTS)]}) > 1


def test_packing_uses_one_shuffle_and_is_independent_of_partitioning(spark):
    df = create_literal_df(
        spark, [(n, [70_000 + n] * (n % 11)) for n in range(200)], ENCODED_SCHEMA
    )
    layout = MatrixLayout(8, rows=4, vocabulary_size=100_000)
    single_partition_df, multi_partition_df = (
        pack_token_ids(df.repartition(n), 3, layout) for n in (1, 5)
    )
    plan = pack_token_ids(df, 3, layout)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert index_by_key(single_partition_df, "pool", "matrix") == index_by_key(
        multi_partition_df, "pool", "matrix"
    )


def test_multi_batch_pool_with_duplicate_ids_is_packed_deterministically(spark):
    rows = [(n % 50, [n] * (1 + n % 7)) for n in range(600)]
    packings = []
    for input_rows, num_partitions, batch_size in (
        (rows, 1, "1000"),
        (rows[::-1], 3, "37"),
    ):
        df = create_literal_df(spark, input_rows, ENCODED_SCHEMA).repartition(
            num_partitions
        )
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            segments_df = unpack_segments(
                pack_token_ids(df, 1, MatrixLayout(16), lot_ids=500)
            )
            packings.append(index_by_key(segments_df, "matrix", "row", "offset"))
    assert packings[0] == packings[1]
    assert sorted(
        (row["doc_id"], row["ids"]) for row in packings[0].values()
    ) == sorted(rows)
    assert {matrix for matrix, _, _ in packings[0]} == set(range(5))


def test_many_duplicate_rows_are_packed_in_multiple_batches(spark):
    df = create_literal_df(spark, [(None, [1, 2, 3])] * 500, ENCODED_SCHEMA)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        segments = collect_rows(
            unpack_segments(pack_token_ids(df, 4, MatrixLayout(30), lot_ids=500))
        )
    assert [(row["doc_id"], row["ids"]) for row in segments] == [
        (None, [1, 2, 3])
    ] * 500
    assert len({row["matrix"] for row in segments}) > 1


@needs_tokenizer
def test_empty_input_returns_no_matrices(spark, tmp_path):
    assert (
        write_packed(documents(spark, []), tmp_path / "packed", read_model()).count()
        == 0
    )
