"""Key sets encoded as bitmaps, small enough to broadcast when a plain list of keys is not.

Each row covers a block of 1,024 consecutive values of a bigint column. Membership tests are exact
for any values; sparse keys just take one row each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_WORD_BITS, _BLOCK_BITS = 6, 10
_WORDS_PER_BLOCK = 1 << (_BLOCK_BITS - _WORD_BITS)


def build_key_bitmaps(
    df: DataFrame, id_column: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Encode the keys of ``df``, made up of the bigint ``id_column`` and any ``extra_keys``.

    Extra keys are prefixed with ``_key_``. ``_repeats`` flags a block with a null or duplicate key.
    """
    block, word, bit = _place(id_column)
    word_exprs = [f"bit_or(if(_word = {n}, _bit, 0L))" for n in range(_WORDS_PER_BLOCK)]
    key_aliases = [f"_key_{name}" for name in extra_keys]
    bit_positions_df = df.selectExpr(*extra_keys, block, word, f"shiftleft(1L, {bit})")
    distinct_count_expr = " + ".join(
        f"bit_count({word_expr})" for word_expr in word_exprs
    )
    return (
        bit_positions_df.toDF(*key_aliases, "_block", "_word", "_bit")
        .groupBy(*key_aliases, "_block")
        .agg(
            expr(f"array({', '.join(word_exprs)}) AS _words"),
            expr(f"count(*) > {distinct_count_expr} AS _repeats"),
        )
    )


def bitmap_join_condition(id_column: str, extra_keys: Sequence[str] = ()) -> Column:
    """Return the condition that joins a row to the ``build_key_bitmaps`` row containing its key."""
    block, word, bit = _place(id_column)
    conditions = [f"{block} = _block", f"getbit(_words[{word}], {bit}) = 1"]
    return expr(
        " AND ".join(conditions + [f"{name} = _key_{name}" for name in extra_keys])
    )


def _place(id_column: str) -> tuple[str, str, str]:
    return (
        f"shiftright({id_column}, {_BLOCK_BITS})",
        f"int(shiftright({id_column}, {_WORD_BITS}) & {_WORDS_PER_BLOCK - 1})",
        f"int({id_column} & {(1 << _WORD_BITS) - 1})",
    )
