"""A small market dataset of edge cases. All data, including malformed text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta

from tests.building import (
    AS_OF,
    bars,
    chart,
    to_epoch_millis,
    make_response,
    snapshot,
    parse_utc,
)
from tidegauge.sources.tables import SNAPSHOT_MEASURES

SPECIAL_CHARS_NAME = ' spaced, "quoted" \\ münze 币 '


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build the rows of all eleven input tables, in random order."""
    rng = random.Random(7)
    tables = {
        "daily_prices": _generate_daily_prices(rng),
        "price_points": _generate_price_points(rng),
        "quote_bars": _generate_quote_bars(rng),
        "chain_blocks": _generate_chain_blocks(rng),
        "market_snapshots": _generate_market_snapshots(rng),
        "price_exports": _generate_price_exports(),
        "chart_payloads": _generate_chart_payloads(rng),
        "metric_payloads": _generate_metric_payloads(),
        "sentiment_payloads": _generate_sentiment_payloads(rng),
        "macro_payloads": _generate_macro_payloads(),
        "snapshot_payloads": _generate_snapshot_payloads(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def generate_random_walk(
    rng: random.Random, steps: int, start: float = 100.0, holes: float = 0.0
) -> list:
    """Generate a random walk of prices, each null or NaN with probability ``holes``."""
    prices = []
    for _ in range(steps):
        start *= math.exp(rng.gauss(0, 0.03))
        prices.append(rng.choice([None, math.nan]) if rng.random() < holes else start)
    return prices


def _measure(rng: random.Random) -> float | None:
    amount = float(rng.randrange(1, 10**9))
    return rng.choices([amount, 0.0, None, math.nan], [20, 1, 1, 1])[0]


def _generate_daily_prices(rng: random.Random) -> list[dict]:
    rows = [
        *bars("btc", generate_random_walk(rng, 420, 50_000), last=AS_OF),
        *bars("BTC", generate_random_walk(rng, 70, 3e-10)),
        *(
            bar
            for bar in bars("eth", generate_random_walk(rng, 400, holes=0.03))
            if rng.random() < 0.93
        ),
        *bars(
            SPECIAL_CHARS_NAME,
            [None] * 3
            + generate_random_walk(rng, 60)
            + [None] * 14
            + generate_random_walk(rng, 9),
        ),
        *bars(
            "",
            generate_random_walk(rng, 40)
            + [0.0, 0.0, -2.5]
            + generate_random_walk(rng, 25),
        ),
        *bars("pegged", [0.1] * 120),
        # The spike value avoids half-cent means, whose rounding would depend on summation order.
        *bars(
            "frozen",
            generate_random_walk(rng, 30) + [97.3] * 55 + [973.03] + [97.3] * 6,
        ),
        *bars(
            "asleep",
            generate_random_walk(rng, 30) + [None] * 70 + generate_random_walk(rng, 2),
        ),
        *bars("fading", generate_random_walk(rng, 30) + [math.nan] * 13),
        *bars("single", [4.0]),
        *bars("unpriced", [None, math.nan] * 6),
        *bars("delisted", generate_random_walk(rng, 40), last=date(2025, 3, 18)),
        *(
            bar
            for n in range(6)
            for bar in bars(f"new-{n}", generate_random_walk(rng, 12))
        ),
    ]
    return [
        bar | {"market_cap": _measure(rng), "total_volume": _measure(rng)}
        for bar in rows
    ]


def _generate_price_points(rng: random.Random) -> list[dict]:
    quotes = [
        (
            series,
            parse_utc("2025-09-13") + timedelta(minutes=20 * rng.randrange(320)),
            price,
        )
        for series, prices in (
            ("btc", generate_random_walk(rng, 400, 50_000, holes=0.1)),
            ("frozen", generate_random_walk(rng, 60, 300.0)),
            (SPECIAL_CHARS_NAME, generate_random_walk(rng, 30)),
            ("", generate_random_walk(rng, 3)),
            ("pegged", [0.1] * 40 + [1.0]),
            ("unpriced", [None] * 3),
        )
        for price in prices
    ]
    boundary_times = (
        "1969-12-31T23:59:59.5",
        "1970-01-21T07:00",
        "2025-09-15",
        "2025-09-18T00:00:01",
    )
    quotes += [("eth", parse_utc(ts), 2.0 + i) for i, ts in enumerate(boundary_times)]
    delays = [
        timedelta(seconds=s)
        for s in (-2, 0.25, 1, 1.5, 3, 1_200, 3_600, 4_800, 200_000)
    ]
    rows = [
        {
            "series": series,
            "ts": ts,
            "received_at": ts + rng.choice(delays),
            "price": price,
        }
        | {"market_cap": _measure(rng), "total_volume": _measure(rng)}
        for series, ts, price in quotes
    ]
    rows.append(
        {"series": "timeless", "received_at": parse_utc("2025-09-15"), "price": 1.0}
    )
    rows.sort(key=lambda row: row["received_at"])
    rows = [row | {"point_id": point_id} for point_id, row in enumerate(rows)]
    return rows + rng.sample(rows, 60) + [rows[200]] * 250


def _generate_quote_bars(rng: random.Random) -> list[dict]:
    downloads = [
        ("btc", "coin", 1_900),
        ("btc", "coin", 30),
        ("eth", "coin", 800),
        ("eth", "Coin", 5),
        ("idx-broad", "index", 400),
        ("idx-broad", "index", 20),
    ]
    rows = [
        {"download_id": download_id, "series": series, "kind": kind}
        | {"bar_date": bar["close_date"], "close_price": bar["price"], "adj_close": 1.0}
        for download_id, (series, kind, days) in enumerate(downloads)
        for bar in bars(
            series,
            generate_random_walk(rng, days, holes=0.1),
            last=AS_OF + timedelta(1),
        )
        if not (kind == "index" and bar["close_date"].weekday() > 4)
        and not (
            series == "eth" and date(2024, 6, 1) < bar["close_date"] < date(2024, 6, 20)
        )
    ]
    return rows + rng.sample(rows, 40)


def _generate_chain_blocks(rng: random.Random) -> list[dict]:
    block_times = [
        parse_utc("2025-05-29") + timedelta(hours=rng.randrange(2_680))
        for _ in range(300)
    ]
    return [
        {
            "block_hash": f"hash-{i}",
            "series": rng.choice(["btc", "eth", SPECIAL_CHARS_NAME]),
        }
        | {
            "block_number": i // 2,
            "block_time": ts,
            "timestamp_month": ts.date().replace(day=1),
        }
        | {"transaction_count": rng.choice([None, 0, 17, 3_000_000_000])}
        for i, ts in enumerate(
            [*block_times, parse_utc("2025-06-01"), parse_utc("2025-05-31T23:59:59.9")]
        )
    ]


def _generate_market_snapshots(rng: random.Random) -> list[dict]:
    return [
        {
            "payload_id": payload_id,
            "status_timestamp": AS_OF - timedelta(12 * rng.randrange(40)),
        }
        | {name: _measure(rng) for name in SNAPSHOT_MEASURES}
        for payload_id in [1, *range(100, 160)]
    ]


def _generate_price_exports() -> list[dict]:
    header = "timestamp,price,market_cap,total_volume"
    files = [
        (
            "btc",
            f"{header}\n2025-08-01,1.5,2,3\n2025-08-01,+2.5e3,,\n2025-09-17,9,9,9\n",
        ),
        (
            "btc",
            f"\r\n{header}\r\n\r\n2025-08-01,.5,5.,-1E-2\r\n2025-07-04,,1,1\r\n2025-08-0",
        ),
        (
            "eth",
            "note,total_volume,price,market_cap,timestamp,note\nx,1,2,3,2023-01-05,\n",
        ),
        ("novel", f"{header}\n2025-09-01,7,,\n2025-02-30,1,1,1\n2025-9-2,1,1,1\n \n"),
        (
            "pegged",
            f"{header}\n2025-09-01,NaN,1,1\n2025-09-02,1d,1,1\n"
            "2025-09-03, 1,1,1\n2025-09-04,1,1,1,",
        ),
        ("frozen", "timestamp,Price,market_cap\n2025-09-01,1,1\n"),
        ("single", ""),
        ("single", "\n\r\n"),
        (SPECIAL_CHARS_NAME, header),
    ]
    return [
        {"file_id": file_id, "series": series, "csv_text": text}
        for file_id, (series, text) in enumerate(files)
    ]


def _generate_invalid_responses(valid_body: dict, series: str = "btc") -> list[dict]:
    """Generate every kind of invalid response, all fetched later than the valid ones."""
    text = json.dumps(valid_body)
    bodies = [
        None,
        "",
        "<html>busy</html>",
        text[:-1],
        text + "}",
        text + text,
        f"[{text}]",
        "null",
    ]
    bodies += ['{"error":"slow down"}', text.replace('"', "'"), text.upper()]
    return [
        *(make_response(50 + i, body, series) for i, body in enumerate(bodies)),
        make_response(70, valid_body, series, http_status=500),
        make_response(71, valid_body, series, http_status=None),
    ]


def _generate_chart_payloads(rng: random.Random) -> list[dict]:
    def make_daily_points(count: int) -> list[tuple[str, float | None]]:
        prices = [
            None if rng.random() < 0.1 else price
            for price in generate_random_walk(rng, count)
        ]
        return [
            (str(bar["close_date"]), bar["price"])
            for bar in bars("", prices, last=AS_OF)
        ]

    misaligned_body = chart(
        [
            *make_daily_points(20),
            ("2025-09-17T08:15:30.250", 3.0),
            ("2025-09-10", 4.0),
            ("2025-09-10", None),
        ]
    )
    misaligned_body["prices"].reverse()
    del misaligned_body["market_caps"][3]
    misaligned_body["total_volumes"][5][0] += 1
    supply_body = {
        name: pairs
        for name, pairs in chart(make_daily_points(9)).items()
        if name != "prices"
    }
    rows = [
        make_response(1, chart(make_daily_points(80)), "btc"),
        make_response(
            2, json.dumps(misaligned_body | {"extra": {"a": [1]}}, indent=1), "btc"
        ),
        make_response(3, chart(make_daily_points(30)), "eth"),
        make_response(4, chart([]), "eth"),
        make_response(5, chart(make_daily_points(12)), "pegged", kind="stablecoin"),
        make_response(6, supply_body, "pegged", kind="stablecoin"),
        make_response(
            7, supply_body | {"prices": "gone"}, SPECIAL_CHARS_NAME, kind="stablecoin"
        ),
        make_response(
            8,
            chart([("1969-12-31T12:00", 1.0), *make_daily_points(2)]),
            "BTC",
            kind="Stablecoin",
        ),
    ]
    for i, pair in enumerate(
        [
            [to_epoch_millis("2025-09-01"), "1.5"],
            [None, 1],
            [1],
            [1, 2, 3],
            None,
            [0.5, 1],
        ]
    ):
        rows.append(
            make_response(
                20 + i, chart(make_daily_points(3)) | {"market_caps": [pair]}, "btc"
            )
        )
    return [
        *rows,
        *rows[:2],
        rows[-1],
        *_generate_invalid_responses(chart(make_daily_points(5))),
    ]


def _generate_metric_payloads() -> list[dict]:
    def make_body(*records: tuple[str | None, object]) -> dict:
        return {
            "data": [
                {"asset": "x", "time": ts, "CapMVRVCur": value} for ts, value in records
            ]
        }

    format_day = "2025-09-{:02}T00:00:00.000000000Z".format
    rows = [
        make_response(
            1,
            make_body(
                *((format_day(n), f"1.{n}") for n in range(1, 20)), ("2019-12-31", "2")
            ),
            "btc",
        ),
        make_response(
            2,
            make_body(
                (format_day(3), 2.5),
                (format_day(3), "-25e-1"),
                ("2025-09-05T23:30:00-02:00", 7),
            ),
            "btc",
        ),
        make_response(
            3,
            make_body(
                (format_day(1), "3"), (format_day(2), "3"), ("2025-09-04T22:00:00", "4")
            ),
            "eth",
        ),
        make_response(4, make_body(), "eth"),
    ]
    for i, invalid_record in enumerate(
        [
            (format_day(1), "."),
            ("2018-01-01", None),
            (format_day(1), True),
            ("soon", 1),
            (None, 1),
        ]
    ):
        rows.append(
            make_response(
                10 + i, make_body((format_day(2), "9"), invalid_record), "btc"
            )
        )
    return [
        *rows,
        rows[0],
        *_generate_invalid_responses(make_body((format_day(1), "8"))),
    ]


def _generate_sentiment_payloads(rng: random.Random) -> list[dict]:
    def make_body(*records: tuple[object, str | None]) -> dict:
        return {
            "data": [
                {"value": "n/a", "value_classification": label, "timestamp": ts}
                for ts, label in records
            ]
        }

    labels = [
        "Extreme Fear",
        "Fear",
        "Neutral",
        "Greed",
        "Extreme Greed",
        "greed",
        "Fear ",
        None,
    ]
    today = to_epoch_millis("2025-09-17") // 1000
    rows = [
        make_response(
            1,
            make_body(
                *((str(today - n * 86_400), rng.choice(labels)) for n in range(380))
            ),
            "btc",
        ),
        make_response(
            2,
            make_body(
                (today - 10, "Greed"),
                (today - 20, "Fear"),
                (today, "Fear"),
                (today, None),
            ),
            "btc",
        ),
        make_response(
            3, make_body(("-1", "Neutral"), (today - 40 * 86_400, "Fear")), "eth"
        ),
        make_response(4, make_body((today, "Greed"), ("pending", "Fear")), "btc"),
        make_response(5, make_body((today + 0.5, "Greed")), "btc"),
    ]
    return [*rows, rows[1], *_generate_invalid_responses(make_body((today, "Neutral")))]


def _generate_macro_payloads() -> list[dict]:
    def make_body(*records: tuple[str, object]) -> dict:
        return {
            "observations": [{"date": day, "value": value} for day, value in records]
        }

    months = [f"{2021 + n // 12}-{n % 12 + 1:02}-01" for n in range(56) if n != 40]
    revisions = [
        ("2024-06-01", "0"),
        ("2025-07-01", "."),
        ("2025-02-01", None),
        ("2025-01-01", 1),
        ("2025-01-01", 3e2),
    ]
    leap_year_cases = [
        "2023-02-28",
        "2024-02-28",
        "2024-02-29",
        "2025-02-28",
        "2025-03-01",
        "2029-01-01",
    ]
    rows = [
        make_response(
            1,
            make_body(*((month, f"{250 + n}.300") for n, month in enumerate(months))),
            "cpi-core",
        ),
        make_response(2, make_body(*revisions), "cpi-core"),
        make_response(
            3,
            make_body(*((day, 10 + n) for n, day in enumerate(leap_year_cases))),
            "leap",
        ),
        make_response(
            4, make_body(("2025-03-01", "1"), ("2025-02-30", "1")), "cpi-core"
        ),
        make_response(5, make_body(("2025-3-1", "1")), "cpi-core"),
    ]
    return [
        *rows,
        rows[0],
        *_generate_invalid_responses(make_body(("2025-08-01", "5")), "cpi-core"),
    ]


def _generate_snapshot_payloads() -> list[dict]:
    noon = "2025-09-16T12:00:00.000Z"
    missing_field_body = snapshot(noon)
    del missing_field_body["data"]["quote"]["USD"]["defi_market_cap"]
    bodies = [
        snapshot(noon),
        snapshot(noon),
        snapshot(noon),
        snapshot("2025-09-01T01:30:00+05:30", eth_dominance=None),
        snapshot(
            "2025-08-31T22:00:00.5-03:00", btc_dominance=5, defi_volume_24h=1.5e40
        ),
        snapshot(
            "2025-08-15T23:59:59",
            deep={"er": {"still": [1]}, "none": {}},
            deep_er_still=None,
        ),
        snapshot(noon, btc_dominance="55.5"),
        snapshot(noon, btc_dominance=[1]),
        snapshot("just now"),
        snapshot(None),
        missing_field_body,
        {},
    ]
    return [
        *(make_response(n, body) for n, body in enumerate(bodies, start=1)),
        *_generate_invalid_responses(snapshot(noon)),
    ]
