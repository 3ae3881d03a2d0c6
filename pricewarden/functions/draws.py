"""Hash-based random sampling that is deterministic across task retries and partitionings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from pricewarden.functions.numeric import ColumnOrName

# Each round roughly halves the remaining correlation with the initial order.
_SHUFFLE_ROUNDS = 32


def uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniform sample from the open interval (0, 1), independent per salt and key."""
    bits = shiftrightunsigned(xxhash64(lit(seed), lit(salt), *keys), 12)
    return (bits + 0.5) / 2.0**52


def permute_index(index: Column, size: int, seed: int, key: ColumnOrName) -> Column:
    """Map an index through a per-key random permutation of ``0 .. size - 1``.

    Distinct indices never collide within a key, which allows row-wise sampling without
    replacement. This is the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012).
    """

    def swap_or_not(current: Column, round_key: Column) -> Column:
        partner = pmod(round_key - current, size)
        swap_hash = xxhash64(round_key, greatest(current, partner))
        return when(swap_hash < 0, partner).otherwise(current)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    round_keys = transform(rounds, lambda i: shiftright(xxhash64(lit(seed), key, i), 1))
    return aggregate(round_keys, index.cast("long"), swap_or_not)
