import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewarden.llm.kernels.agenda import BpeMerger
from pricewarden.llm.kernels.pieces import PieceCodec
from pricewarden.llm.queries import piece_round_trip
from pricewarden.llm.sentence_pieces import (
    read_model,
    with_decoded_text,
    with_round_trip,
    with_token_ids,
)
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_other_columns,
    needs_tokenizer,
    prose,
)
from tests.support import index_by_key, collect_rows, read_table_rows

pytestmark = needs_tokenizer

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(read_model())


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text() | st.text(" \n=-.aeéthrs▁", max_size=80), min_size=1, max_size=5)
)
def test_encode_matches_sentencepiece(codec, texts):
    assert codec.encode(texts).to_pylist() == codec.library.encode(texts)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999), min_size=1), min_size=1
    )
)
def test_decode_matches_sentencepiece(codec, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == [codec.library.decode(ids) for ids in id_lists]


def test_edge_case_and_long_texts_round_trip(spark, codec):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000), "a" * 100_000, " " * 1000]
    docs_df = documents(spark, [*enumerate(texts), (None, "again"), (None, "again")])
    encoded_df = with_token_ids(
        docs_df.withColumn("ids", docs_df.text), read_model(), verify=False
    )
    rows = collect_rows(with_decoded_text(encoded_df, read_model(), verify=False))
    assert len(rows) == len(texts) + 2 and preserves_other_columns(rows)
    for row in rows:
        assert row["ids"] == codec.library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_null_ids_decode_as_empty_and_out_of_vocabulary_ids_raise(spark, codec):
    ids_df = create_literal_df(spark, [(None,), ([],)], "ids array<int>")
    assert [
        row.decoded for row in with_decoded_text(ids_df, read_model()).collect()
    ] == ["", ""]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        codec.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_verify_raises_on_mismatch_with_sentencepiece(monkeypatch):
    verifying_codec = PieceCodec(read_model(), verify=True)
    monkeypatch.setattr(BpeMerger, "merge_together", lambda _, characters: characters)
    with pytest.raises(ValueError, match="differ"):
        verifying_codec.encode(["left unmerged"])


def test_empty_input_returns_no_rows(spark):
    assert with_token_ids(documents(spark, []), read_model()).collect() == []


def test_digests_match_sentencepiece_on_sample_documents(spark, codec, small_tables):
    rows_by_id = index_by_key(piece_round_trip(spark, small_tables), "doc_id")
    for doc in read_table_rows(small_tables, "documents"):
        ids = codec.library.encode(doc["text"])
        texts = ",".join(map(str, ids)), codec.library.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(rows_by_id[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]


def test_round_trip_handles_null_text_and_empty_input(spark):
    (row,) = collect_rows(
        with_round_trip(documents(spark, [(None, None)]), read_model())
    )
    assert (row["ids"], row["decoded"]) == ([], "")
    assert with_round_trip(documents(spark, []), read_model()).collect() == []


def test_error_names_missing_tokenizer_dir_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        read_model()
