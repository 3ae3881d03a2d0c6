"""Test data for a synthetic fund: 200 low-volatility prices with two spikes, plus row builders."""

import math
from datetime import date, datetime, timedelta

RETURN_SPIKES = {19: 0.3, 150: -0.3}


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def make_single_fund_tables(name: str = "Calm") -> dict[str, list[dict]]:
    fund = {
        "fund_id": 1,
        "fund_name": name,
        "fund_type": "Bond",
        "breach_threshold": 0.005,
    }
    prices = [
        {"nav_id": n} | _make_price(n, RETURN_SPIKES.get(n, 0.001 * math.sin(n * n)))
        for n in range(200)
    ]
    return {"dim_fund": [fund | {"asset_class": "Bond"}], "fact_nav_pricing": prices}


def make_multi_fund_tables(num_funds: int, days: int = 200) -> dict[str, list[dict]]:
    """Build tables for similar funds with IDs from 1; fund f on day n has nav_id 1000 * f + n."""
    (fund,) = make_single_fund_tables()["dim_fund"]
    fund_ids = range(1, num_funds + 1)
    prices = [
        _make_price(n, RETURN_SPIKES.get(n, 0.001 * math.sin(f * n * n)))
        | {"nav_id": 1000 * f + n, "fund_id": f}
        for f in fund_ids
        for n in range(days)
    ]
    return {
        "dim_fund": [fund | {"fund_id": f} for f in fund_ids],
        "fact_nav_pricing": prices,
    }


def make_message(
    feed_id: int, day_offset: int, daily_return: float, hour: int = 0
) -> dict:
    received_at = datetime(2024, 1, 1) + timedelta(day_offset, hours=hour)
    return {"feed_id": feed_id, "received_at": received_at} | _make_price(
        day_offset, daily_return
    )


def make_reply(anomaly_id: int, text: str) -> dict:
    metadata = {"reply_id": anomaly_id, "received_at": datetime(2025, 1, 1)}
    return metadata | {"anomaly_id": anomaly_id, "reply_text": text}


def _make_price(day_offset: int, daily_return: float) -> dict:
    measures = {"nav_value": 100 * (1 + daily_return), "daily_return": daily_return}
    return {
        "fund_id": 1,
        "price_date": day(day_offset),
        "benchmark_return": 0.0,
    } | measures
