"""Feeds that return an array of dated records: MVRV, fear and greed, and price indexes.

Responses overlap, and later ones revise earlier ones. Values are declared as strings because
the feeds send both quoted and unquoted numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    struct,
    transform,
    try_element_at,
)

from tidegauge.feeds.responses import Feed
from tidegauge.functions.dates import (
    EPOCH_SECONDS_RANGE,
    epoch_date,
    parse_date,
    parse_iso_date,
)
from tidegauge.functions.numbers import parse_decimal, parse_integer
from tidegauge.operators.periods import filter_date_range
from tidegauge.operators.ranking import get_last_n_rows, get_latest_per_group

# History retention limits for each feed.
MVRV_START = date(2020, 1, 1)
SENTIMENT_READINGS = 365
MACRO_START = date(2023, 1, 1)
MACRO_END = date(2028, 12, 31)

# Ordinal encoding of the fear and greed labels.
SENTIMENT_ORDINALS = {
    "Extreme Fear": 1,
    "Fear": 2,
    "Neutral": 3,
    "Greed": 4,
    "Extreme Greed": 5,
}


def _parse_mvrv_record(record: Column) -> Column:
    return struct(
        parse_iso_date(record["time"]).alias("obs_date"),
        parse_decimal(record["CapMVRVCur"]).alias("mvrv"),
    )


def _parse_sentiment_record(record: Column) -> Column:
    return struct(
        parse_integer(record["timestamp"]).alias("seconds"),
        record["value_classification"].alias("value_classification"),
    )


def _parse_macro_record(record: Column) -> Column:
    return struct(
        parse_date(record["date"]).alias("obs_date"),
        parse_decimal(record["value"]).alias("obs_value"),
    )


ASSET_METRIC = Feed(
    fields="data ARRAY<STRUCT<time: STRING, CapMVRVCur: STRING>>",
    decode=lambda body: transform(body["data"], _parse_mvrv_record),
    flaws={
        "bad time": "exists(body, record -> record.obs_date IS NULL)",
        "bad number": "exists(body, record -> record.mvrv IS NULL)",
    },
)
SENTIMENT_INDEX = Feed(
    fields="data ARRAY<STRUCT<value_classification: STRING, timestamp: STRING>>",
    decode=lambda body: transform(body["data"], _parse_sentiment_record),
    flaws={
        "bad timestamp": "exists(body.seconds, s -> s IS NULL OR s < {} OR s > {})".format(
            *EPOCH_SECONDS_RANGE
        )
    },
)
MACRO_SERIES = Feed(
    fields="observations ARRAY<STRUCT<date: STRING, value: STRING>>",
    decode=lambda body: transform(body["observations"], _parse_macro_record),
    flaws={"bad date": "exists(body, record -> record.obs_date IS NULL)"},
)


def sentiment_ordinal(label: Column | str) -> Column:
    """Map a fear and greed label to its ordinal, or null if there is no exact match."""
    ordinals = create_map(*map(lit, chain.from_iterable(SENTIMENT_ORDINALS.items())))
    return try_element_at(ordinals, label).cast("bigint")


def mvrv_readings(
    responses: DataFrame, as_of: date, start: date = MVRV_START
) -> DataFrame:
    """Return the latest MVRV per series and day from valid responses."""
    return _get_latest_revision(
        filter_date_range(_explode_records(responses), "obs_date", start, as_of)
    )


def sentiment_readings(
    responses: DataFrame, limit: int = SENTIMENT_READINGS
) -> DataFrame:
    """Return the latest ``limit`` daily labels and ordinals per series from valid responses."""
    records = _explode_records(responses).withColumn(
        "obs_date", epoch_date(col("seconds"))
    )
    daily_readings = get_last_n_rows(
        _get_latest_revision(records, ["seconds"]), limit, order="obs_date"
    )
    return daily_readings.withColumn(
        "numeric_sentiment", sentiment_ordinal("value_classification")
    )


def macro_readings(
    responses: DataFrame, start: date = MACRO_START, end: date = MACRO_END
) -> DataFrame:
    """Return the latest index value per series and month from valid responses, even if null."""
    return _get_latest_revision(
        filter_date_range(_explode_records(responses), "obs_date", start, end)
    )


def _explode_records(responses: DataFrame) -> DataFrame:
    exploded_df = responses.selectExpr(
        "series", "payload_id", "posexplode(body) AS (position, record)"
    )
    return exploded_df.select("series", "payload_id", "position", "record.*")


def _get_latest_revision(
    records: DataFrame, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    order_cols = ["payload_id", *tiebreak_cols, "position"]
    return get_latest_per_group(records, ["series", "obs_date"], order_cols).drop(
        *order_cols
    )
