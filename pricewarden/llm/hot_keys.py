"""A many-to-one join that salts hot keys to avoid data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

# Only the most frequent keys are salted. This bounds the broadcast size, and any other key holds
# at most 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 256


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner, left or semi join ``df`` to ``lookup_df``, which must have one row per join key.

    Rows with a hot key are salted by hashing the ``salt_by`` column, using at most one salt per
    shuffle partition, and the lookup row is replicated for each salt. Pass ``counts``, with the
    number of rows per key in a ``count`` column, to avoid recomputing it.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key).count() if counts is None else counts
    required_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(num_partitions)
    ).cast("int")
    hot_keys_df = broadcast(
        counts.where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, required_salts.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(F.hash(salt_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
