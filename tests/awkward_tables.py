"""Small synthetic input tables covering edge cases such as nulls, NaNs and duplicates."""

import json
import random
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")
NOT_FINITE = [None, NAN, INF, -INF]

FIRST_DAY = date(2024, 11, 4)
WEEKDAYS = [day for n in range(330) if (day := FIRST_DAY + timedelta(n)).weekday() < 5]
STORED_DAYS = 170

LONG_FUND = 1
FLAT_FUND = 2
DIRTY_FUND = 3
UNKNOWN_FUND = 9_000_000_000
ANOMALY_TYPES = [
    "fat_finger",
    "stale_price",
    "fx_shock",
    "liquidity_event",
    "corporate_action",
]

# Fund ID -> (fund type, asset class, breach threshold, number of prices).
FUND_SPECS = {
    LONG_FUND: ("Equity", "Equity", 0.01, STORED_DAYS),
    FLAT_FUND: (" money MARKET ", "MMF", 0.002, 100),
    DIRTY_FUND: ("Bond", "Bond", 0.005, 150),
    4: ("Equity", "Equity", NAN, 45),
    5: ("equity", "Equity", 0.0, 42),
    6: ("Mixed", "Mixed", -0.001, 30),
    7: ("Hedge", "Other", INF, 21),
    8: ("MMF", "Cash", 0.002, 20),
    9: ("Bond", "Bond", 0.005, 19),
    10: ("Bond", "Bond", 0.004, 1),
    11: ("Mixed", "Mixed", 0.005, 0),
}

_REPLY_PAYLOAD = {
    "observation": 'The "final" NAV rose 4.2% – über Nacht.',
    "likely_cause": "A Stale quote, not FX.",
    "recommended_action": "Recompute {all} prices.",
    "confidence": "Medium",
}
_REPLY_JSON = json.dumps(_REPLY_PAYLOAD, ensure_ascii=False)

# Synthetic model replies; most are intentionally malformed.
REPLY_TEXTS = [
    _REPLY_JSON,
    json.dumps(_REPLY_PAYLOAD, indent=2),
    f"\r\n\t ```json\n{_REPLY_JSON}\n``` \u00a0\u2003\u0085",
    f"``{'```json'}`{_REPLY_JSON}",
    f"Here it is: {_REPLY_JSON}",
    f"{_REPLY_JSON} Anything else?",
    f"{_REPLY_JSON}]",
    f"{_REPLY_JSON}, {_REPLY_JSON}",
    f"{_REPLY_JSON}],[{_REPLY_JSON}",
    f"{_REPLY_JSON},7",
    f"[{_REPLY_JSON}]",
    _REPLY_JSON[:-12],
    _REPLY_JSON[:-1] + ",}",
    str(_REPLY_PAYLOAD),
    "{}",
    '{"observation": null, "confidence": null}',
    '{"Observation": "wrong case", "details": {"confidence": "Low"}}',
    '{"confidence": "High", "likely_cause": "first", "confidence": 85, "likely_cause": null}',
    '{"observation": [1, 2.5, "é"], "likely_cause": {"a": true}, "confidence": false}',
    '{"observation": "raw\nline break"}',
    '{"unused": "raw\nline break"}',
    '{"observation": NaN}',
    '{"observation": 01}',
    '"a bare string"',
    "null",
    "42",
    "",
    " \n ",
    "Prüfung 📉 評価 " * 150,
    None,
]

_RATIONALES = [
    "",
    "OBSERVATION: fx moved. CAUSE: Thin LIQUIDITY left stale marks. ACTION: None.",
    "CAUSE: unclear ACTION: check for a fat-finger CAUSE: stale",
    "CAUSE: a\nCorporate Action",
    "cause: stale",
    "CAUSE: ACTION: Fat-Finger",
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    prices = _make_prices(rng)
    anomalies = _make_findings(rng, prices)
    tables = {
        "dim_fund": _make_funds(),
        "fact_nav_pricing": prices,
        "fact_anomalies": anomalies,
        "nav_feed": _make_messages(rng, prices),
        "fund_feed": _make_fund_records(rng),
        "regime_periods": _make_regime_periods(),
        "error_plan": _make_error_plan(rng),
        "model_replies": _make_replies(rng, anomalies),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_replace(rng, probability, value, replacements):
    return rng.choice(replacements) if rng.random() < probability else value


def _make_funds():
    return [
        {
            "fund_id": fund_id,
            "fund_name": f"Fonds é {min(fund_id, 10)}",
            "fund_type": fund_type,
            "asset_class": asset_class,
            "base_currency": None if fund_id == 2 else "USD",
            "benchmark": {6: None, 7: "Own index"}.get(fund_id, "Shared index"),
            "breach_threshold": threshold,
            "initial_nav": NAN if fund_id == 5 else 97.3,
            "created_at": None if fund_id == 3 else datetime(2024, 1, 1),
        }
        for fund_id, (fund_type, asset_class, threshold, _) in FUND_SPECS.items()
    ]


def _make_prices(rng):
    lengths = {fund_id: spec[-1] for fund_id, spec in FUND_SPECS.items()} | {
        UNKNOWN_FUND: 25
    }
    histories = {}
    for fund_id, length in lengths.items():
        candidate_days = WEEKDAYS[max(0, STORED_DAYS - length - 8) : STORED_DAYS]
        nav, histories[fund_id] = 100.0, []
        for day in sorted(rng.sample(candidate_days, length)):
            anomaly_type = _maybe_replace(rng, 0.05, None, ANOMALY_TYPES)
            daily_return = rng.gauss(0, 0.05 if anomaly_type else 0.006)
            nav = 100.0 if fund_id == FLAT_FUND else round(nav * (1 + daily_return), 6)
            histories[fund_id].append(
                {
                    "fund_id": fund_id,
                    "price_date": day,
                    "total_net_assets": _maybe_replace(
                        rng, 0.1, nav * 1000, [0.0, 9e4, *NOT_FINITE]
                    ),
                    "shares_outstanding": _maybe_replace(
                        rng, 0.1, 1000.0, [0.0, *NOT_FINITE]
                    ),
                    "nav_value": nav,
                    "benchmark_return": (
                        0.0 if fund_id == FLAT_FUND else rng.gauss(0, 0.005)
                    ),
                    "daily_return": 0.0001 if fund_id == FLAT_FUND else daily_return,
                    "market_regime": rng.choice(
                        ["bull", "stress", "sideways", "unknown", None]
                    ),
                    "is_injected_anomaly": (
                        True if anomaly_type else rng.choice([False, False, None])
                    ),
                    "anomaly_type": anomaly_type,
                    "created_at": _maybe_replace(
                        rng, 0.1, datetime(2025, 7, 1), [None]
                    ),
                }
            )

    dirty_rows = histories[DIRTY_FUND]
    for idx, value in {
        2: INF,
        5: -INF,
        40: NAN,
        41: None,
        70: 0.005,
        71: -0.005,
    }.items():
        dirty_rows[idx]["daily_return"] = value
    for idx, value in {100: 0.02, 101: -0.02, 120: -1.5, 140: -1.0}.items():
        dirty_rows[idx]["daily_return"] = value
    dirty_rows[75]["benchmark_return"], dirty_rows[110]["benchmark_return"] = NAN, None
    for indices, value in [
        (range(28), 0.0),
        (range(62, 68), NAN),
        ([80], INF),
        ([90], -3.0),
    ]:
        for idx in indices:
            dirty_rows[idx]["nav_value"] = value
    for idx in [*range(125, 130), *range(131, 135)]:
        dirty_rows[idx] |= {"nav_value": 55.5, "anomaly_type": "stale_price"}
    monday_row = next(
        row for row in dirty_rows[50:] if row["price_date"].weekday() == 0
    )
    monday_row["price_date"] -= timedelta(1)

    prices = [row for history in histories.values() for row in history]
    for row, nav_id in zip(
        prices, rng.sample(range(1, 5000), len(prices)), strict=True
    ):
        row["nav_id"] = nav_id
    return prices


def _make_messages(rng, prices):
    # The second timestamp falls in the Central European spring DST gap.
    timestamps = [
        datetime(2025, 7, 1),
        datetime(2025, 3, 30, 2, 30),
        datetime(2025, 8, 31, 23, 59),
    ]
    fund_ids = (
        [LONG_FUND] * 8
        + [FLAT_FUND] * 2
        + [DIRTY_FUND, 4, 4, 6, 7, 8, 11, 12, 777, None]
    )
    messages = []
    for _ in range(700):
        fund_id = rng.choice(fund_ids)
        daily_return = 0.0001 if fund_id == FLAT_FUND else round(rng.gauss(0, 0.005), 4)
        messages.append(
            {
                "fund_id": fund_id,
                "price_date": _maybe_replace(
                    rng, 0.03, rng.choice(WEEKDAYS[160:]), [None]
                ),
                "total_net_assets": _maybe_replace(rng, 0.3, 1e5, NOT_FINITE),
                "shares_outstanding": _maybe_replace(rng, 0.3, 1e3, NOT_FINITE),
                "nav_value": _maybe_replace(
                    rng, 0.1, rng.uniform(90, 110), [0.0, -1.0, *NOT_FINITE]
                ),
                "benchmark_return": _maybe_replace(
                    rng, 0.02, rng.choice([0.0, 0.001]), NOT_FINITE
                ),
                "daily_return": _maybe_replace(
                    rng, 0.04, daily_return, [0.2, -0.3, 0.07, 0.01, *NOT_FINITE]
                ),
            }
        )
    restated = [row for row in prices if row["fund_id"] != LONG_FUND][::9]
    messages += [dict(row) for row in restated]
    messages.append(
        {"fund_id": LONG_FUND, "price_date": WEEKDAYS[30], "nav_value": 500.0}
    )
    for message, feed_id in zip(
        messages, rng.sample(range(9999), len(messages)), strict=True
    ):
        message["feed_id"] = feed_id
        message["received_at"] = rng.choice(timestamps) + timedelta(
            minutes=rng.choice([0, 1, 60])
        )
        message["sender"] = rng.choice(
            ["admin", " ADMIN ", "Émile", "\tadmin", " ", None]
        )
    return messages + messages[:40] + [messages[0]] * 70


def _make_fund_records(rng):
    names = [
        *(f"New fund {n}" for n in range(12)),
        "new fund 1",
        "New fund 1 ",
        "Fonds é 1",
        "",
    ]
    records = [
        {
            "record_id": record_id,
            "fund_name": rng.choice([*names, "📉" * 100, "x" * 101, None]),
            "fund_type": _maybe_replace(rng, 0.1, "Bond", [None, "t" * 50, "t" * 51]),
            "asset_class": _maybe_replace(rng, 0.1, "Bond", [None, "c" * 51]),
            "base_currency": rng.choice(["USD", "", None, "c" * 10, "EUR" + " " * 8]),
            "benchmark": _maybe_replace(rng, 0.2, "Index", [None, "b" * 101]),
            "breach_threshold": _maybe_replace(rng, 0.1, 0.005, [-1.0, *NOT_FINITE]),
            "initial_nav": _maybe_replace(rng, 0.1, float(record_id), NOT_FINITE),
            "received_at": datetime(2025, 7, rng.randint(1, 2)),
        }
        for record_id in range(90)
    ]
    return records + records[:20]


def _make_regime_periods():
    periods = [
        ("bull", WEEKDAYS[0], WEEKDAYS[180]),
        ("bear", WEEKDAYS[185], date.max),
        ("stress", WEEKDAYS[175], WEEKDAYS[182]),
        ("backwards", WEEKDAYS[200], WEEKDAYS[190]),
    ]
    return [
        {"period_id": n, "market_regime": name, "first_date": first, "last_date": last}
        for n, (name, first, last) in enumerate(periods)
    ]


def _make_error_plan(rng):
    plan = []
    for plan_idx in rng.sample(range(-20, 900), 260):
        anomaly_type = rng.choice([*ANOMALY_TYPES, "stale_price", "STALE_PRICE"])
        plan.append(
            {
                "plan_idx": plan_idx,
                "fund_id": rng.choice(
                    [LONG_FUND] * 8 + [DIRTY_FUND] * 3 + [6, 11, UNKNOWN_FUND]
                ),
                "price_date": FIRST_DAY + timedelta(rng.randint(80, 240)),
                "kind": anomaly_type,
                "magnitude": _maybe_replace(
                    rng, 0.02, round(rng.uniform(-0.2, 0.2), 4), [NAN, 9.0]
                ),
            }
        )
    return plan


def _make_findings(rng, prices):
    def maybe_non_finite(value):
        return _maybe_replace(rng, 0.08, value, NOT_FINITE)

    anomalies = []
    for anomaly_id in range(1, 241):
        price = rng.choice(prices[::5])
        anomalies.append(
            {
                "anomaly_id": anomaly_id,
                "nav_id": _maybe_replace(
                    rng, 0.2, price["nav_id"], [None, None, 99_999]
                ),
                "fund_id": _maybe_replace(rng, 0.1, price["fund_id"], [None, 11, 777]),
                "price_date": price["price_date"]
                - timedelta(rng.choice([0, 0, 0, 1, 2, 200])),
                "nav_value": maybe_non_finite(
                    rng.choice([price["nav_value"], 1234567.00005, 0.00005])
                ),
                "daily_return": maybe_non_finite(
                    rng.choice([price["daily_return"], -1e-9])
                ),
                "z_score": maybe_non_finite(
                    rng.choice([rng.gauss(0, 3), 0.125, 2.675, -0.001])
                ),
                "isolation_score": maybe_non_finite(rng.random()),
                "lof_score": maybe_non_finite(rng.random()),
                "risk_score": maybe_non_finite(
                    rng.choice([59.99, 60.0, 60.25, 75.35, rng.uniform(30, 99)])
                ),
                "is_statistical_flag": rng.choice([True, False, None]),
                "is_breach": _maybe_replace(rng, 0.2, True, [False, None]),
                "breach_threshold": maybe_non_finite(
                    rng.choice([0.005, 0.00125, 0.0, -0.01])
                ),
                "breach_magnitude": maybe_non_finite(rng.random() / 10),
                "market_regime": price["market_regime"],
                "llm_rationale": _maybe_replace(rng, 0.3, None, _RATIONALES),
                "llm_confidence": rng.choice([None, "High"]),
                "reviewed": rng.choice([True, False, False, None]),
                "created_at": _maybe_replace(
                    rng, 0.1, datetime(2025, 3, 29, 2, 30), [None]
                ),
            }
        )
    return anomalies


def _make_replies(rng, anomalies):
    pending_ids = [
        row["anomaly_id"]
        for row in anomalies
        if (row["is_breach"], row["risk_score"], row["llm_rationale"])
        == (True, 60.0, None)
        and row["fund_id"] in FUND_SPECS
    ]
    # IDs above 240 match no existing anomaly, but will be assigned to the next ones inserted.
    anomaly_ids = [rng.randint(1, 300) for _ in range(420)] + [pending_ids[0]] * 70
    offset_seconds = [-1, 0, 3600, 86_400, 86_401, 500_000]
    replies = [
        {
            "reply_id": reply_id,
            "anomaly_id": anomaly_id,
            "reply_text": _maybe_replace(
                rng, 0.25, REPLY_TEXTS[reply_id % len(REPLY_TEXTS)], [None]
            ),
            "received_at": datetime(2025, 3, 29, 2, 30)
            + timedelta(seconds=rng.choice(offset_seconds)),
        }
        for reply_id, anomaly_id in enumerate(anomaly_ids)
    ]
    return replies + replies[::6]
