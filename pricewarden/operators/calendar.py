"""Tables with one row per date. Their size depends on the calendar, not on the number of funds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    max_by,
    row_number,
    sequence,
    year,
)

from pricewarden.operators.sizing import broadcast_if_small

# Number of dates at each end of the history that are excluded from error injection.
EDGE_DATES = 30


def index_dates(dates_df: DataFrame) -> DataFrame:
    """Add a zero-based ``day_index`` and an ``is_eligible`` flag to distinct ``price_date`` rows."""
    date_window = Window.orderBy("price_date")
    is_eligible = lag("price_date", EDGE_DATES).over(date_window).isNotNull() & (
        lead("price_date", EDGE_DATES).over(date_window).isNotNull()
    )
    day_index = row_number().over(date_window).cast("long") - 1
    return dates_df.withColumns({"day_index": day_index, "is_eligible": is_eligible})


def get_pricing_dates(prices_df: DataFrame) -> DataFrame:
    """Return the indexed dates on which any fund has a price."""
    return index_dates(prices_df.select("price_date").distinct())


def with_market_regime(df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Add the ``market_regime`` of the highest ``period_id`` that covers each ``price_date``.

    Only distinct dates are joined to the periods, with year as the join key, so ``df`` is scanned
    twice.
    """
    dates_df = df.select("price_date", year("price_date").alias("year")).distinct()
    regimes_df = (
        periods_df.withColumn(
            "year", explode(sequence(year("first_date"), year("last_date")))
        )
        .join(dates_df, "year")
        .where(col("price_date").between(col("first_date"), col("last_date")))
        .groupBy("price_date")
        .agg(max_by("market_regime", "period_id").alias("market_regime"))
    )
    return df.join(broadcast_if_small(regimes_df), "price_date", "left")
