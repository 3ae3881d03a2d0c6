"""Shuffle-free encoding and decoding with a SentencePiece BPE model.

Adjacent symbols are merged using a priority queue ordered by score (``kernels.agenda``). With
``verify``, every text in every Arrow batch is also run through the sentencepiece library, and any
mismatch fails the job. This guards against models that tokenize differently, such as unigram
models or models with user-defined symbols.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from pricewarden.llm.columns import null_to_empty
from pricewarden.llm.kernels.pieces import PieceCodec, iter_slices

DEFAULT_MODEL = "piece_bpe_32k.model"
# Batches are processed in slices of roughly this many bytes or token ids.
_SLICE_SIZE = 2 << 20


def read_model(path: str | Path | None = None) -> bytes:
    """Read a model file on the driver, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def with_token_ids(docs: DataFrame, model: bytes, verify: bool = True) -> DataFrame:
    """Add ``ids``, the full text's token ids without BOS/EOS; empty for null or empty text."""
    codec = PieceCodec(model, verify)
    encode_udf = _sliced_udf(
        lambda texts: codec.encode(texts.to_pylist()), "array<int>"
    )
    return docs.withColumn("ids", encode_udf(null_to_empty()))


def with_decoded_text(df: DataFrame, model: bytes, verify: bool = True) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; empty for null or empty ids. Unknown ids raise."""
    codec = PieceCodec(model, verify)
    decode_udf = _sliced_udf(
        lambda ids: pa.array(codec.decode(ids), pa.string()), "string"
    )
    return df.withColumn(
        "decoded", decode_udf(coalesce("ids", array().cast("array<int>")))
    )


def with_round_trip(docs: DataFrame, model: bytes, verify: bool = True) -> DataFrame:
    """Add both ``ids`` and ``decoded``, using one Python worker per task instead of two.

    Null text yields no ids and decodes to an empty string. Empty input returns an empty DataFrame.
    """
    codec = PieceCodec(model, verify)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts.to_pylist())
        decoded = pa.array(codec.decode(ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result = _sliced_udf(encode_and_decode, "ids array<int>, decoded string")(
        null_to_empty()
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _sliced_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Callable:
    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, _SLICE_SIZE))

    return apply
