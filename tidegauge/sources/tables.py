"""Definitions of all tables written by the jobs, including column types and descriptions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidegauge.defaults import PRICE_MEASURES
from tidegauge.functions.documents import flat_name
from tidegauge.sources.schema import Table, described_field


def _double_fields(**descriptions: str) -> tuple[StructField, ...]:
    return tuple(
        described_field(name, DoubleType(), text) for name, text in descriptions.items()
    )


def _dated_array_type(measure: str) -> ArrayType:
    return ArrayType(
        StructType().add("close_date", DateType()).add(measure, DoubleType())
    )


def _ema_fields(spans: Iterable[int]) -> tuple[StructField, ...]:
    return _double_fields(
        **{f"ema_{n}": f"Exponential average of the price, span {n}" for n in spans}
    )


# Number of series hash buckets for tables whose merges touch only a few series at a time.
SERIES_BUCKETS = 8

# Market-wide snapshot measures, keyed by their JSON path in the feed's response.
SNAPSHOT_PATHS = {
    "data.eth_dominance": "Share of eth in the total market cap, in percent",
    "data.btc_dominance": "Share of btc in the total market cap, in percent",
    "data.defi_volume_24h": "Decentralised finance turnover over 24 hours, in US dollars",
    "data.defi_market_cap": "Market cap of decentralised finance, in US dollars",
    "data.stablecoin_volume_24h": "Stablecoin turnover over 24 hours, in US dollars",
    "data.stablecoin_market_cap": "Market cap of stablecoins, in US dollars",
    "data.derivatives_volume_24h": "Derivatives turnover over 24 hours, in US dollars",
    "data.quote.USD.total_market_cap": "Market cap of all coins, in US dollars",
    "data.quote.USD.total_volume_24h": "Turnover of all coins over 24 hours, in US dollars",
    "data.quote.USD.altcoin_volume_24h": "Altcoin turnover over 24 hours, in US dollars",
    "data.quote.USD.altcoin_market_cap": "Market cap of altcoins, in US dollars",
    "data.quote.USD.defi_market_cap": "Market cap of decentralised finance in the dollar quote",
}
SNAPSHOT_MEASURES = tuple(map(flat_name, SNAPSHOT_PATHS))

_SERIES_FIELD = described_field(
    "series", StringType(), "Name of the asset, index or statistic"
)
_CLOSE_DATE_FIELD = described_field(
    "close_date", DateType(), "UTC day that the row closes"
)
_BAR_KEY_FIELDS = (_SERIES_FIELD, _CLOSE_DATE_FIELD)
_OBSERVATION_KEY_FIELDS = (
    _SERIES_FIELD,
    described_field("obs_date", DateType(), "UTC day of the reading"),
)
_PAYLOAD_ID_FIELD = described_field(
    "payload_id", LongType(), "Response that the row came from"
)
_SNAPSHOT_KEY_FIELDS = (
    _PAYLOAD_ID_FIELD,
    described_field("status_timestamp", DateType(), "UTC day of the snapshot"),
)
_AS_OF_FIELD = described_field("as_of", DateType(), "Day of the run")
_REASON_FIELD = described_field("reason", StringType(), "Why the input was set aside")
_POINT_FIELDS = (
    described_field("point_id", LongType(), "Quote's number in order of arrival"),
    _SERIES_FIELD,
    described_field("ts", TimestampType(), "Time of the quote"),
)

_PRICE, _MARKET_CAP, _VOLUME = _PRICES = _double_fields(
    price="Last known price, in US dollars",
    market_cap="Last known market cap, in US dollars",
    total_volume="Turnover over the trailing 24 hours, in US dollars",
)
_SNAPSHOT_VALUE_FIELDS = _double_fields(
    **{flat_name(path): text for path, text in SNAPSHOT_PATHS.items()}
)
_SMA_FIELDS = _double_fields(
    **{f"sma_{n}": f"Mean price of the last {n} bars" for n in (10, 20, 50)}
)
_EMA_FIELDS = _ema_fields((9, 12, 26, 20, 50, 200))
_MACD_FIELDS = _double_fields(
    macd_line="Span-12 minus span-26 exponential average",
    signal_line="Span-9 exponential average of the MACD line",
    histogram="MACD line minus signal line",
)
_RSI_FIELDS = _double_fields(
    rsi_14="Relative strength index with span 14, from 0 to 100"
)
_BAND_FIELDS = _double_fields(
    middle_band="Mean of the last 20 prices",
    upper_band="Middle band plus two sample standard deviations",
    lower_band="Middle band minus two sample standard deviations",
    bb_width="Upper minus lower band",
    percent_b="Position of the price: 0 on the lower band, 1 on the upper",
)
_VERDICT_FIELDS = (
    described_field(
        "bullish_count", IntegerType(), "Indicator families with a bullish signal"
    ),
    described_field(
        "bearish_count", IntegerType(), "Indicator families with a bearish signal"
    ),
    described_field(
        "bullish_pct", DoubleType(), "Bullish share of the votes, in percent"
    ),
    described_field(
        "overall_sentiment", StringType(), "Verdict that the bullish share earns"
    ),
)

# Tables ingested from the feeds.

DAILY_PRICES = Table(
    "daily_prices",
    "Daily close, market cap and volume from all responses",
    (*_BAR_KEY_FIELDS, *_PRICES),
)
LATEST_CHART = Table(
    "latest_chart",
    "Daily close, market cap and volume from each series' newest usable response",
    (*_BAR_KEY_FIELDS, *_PRICES),
    grain="month",
)
STABLECOINS = Table(
    "stablecoins",
    "Daily market cap and volume of stablecoins",
    (*_BAR_KEY_FIELDS, _MARKET_CAP, _VOLUME),
    grain="month",
)
MARKET_SNAPSHOTS = Table(
    "market_snapshots",
    "Append-only log of whole-market snapshots, one row per response",
    (*_SNAPSHOT_KEY_FIELDS, *_SNAPSHOT_VALUE_FIELDS),
    key=("payload_id",),
    date_column="status_timestamp",
    grain="month",
)
MVRV = Table(
    "mvrv",
    "Daily on-chain valuation of each coin",
    (
        *_OBSERVATION_KEY_FIELDS,
        *_double_fields(mvrv="Market value divided by realised value"),
    ),
    key=("series", "obs_date"),
    date_column="obs_date",
    grain="year",
)
FEAR_GREED = Table(
    "fear_greed",
    "Daily fear and greed readings",
    (
        *_OBSERVATION_KEY_FIELDS,
        described_field(
            "value_classification", StringType(), "Label as the feed gave it"
        ),
        described_field(
            "numeric_sentiment", LongType(), "1 for extreme fear to 5 for extreme greed"
        ),
    ),
    key=("series", "obs_date"),
    date_column="obs_date",
    newest_first=True,
)
MACRO_SERIES = Table(
    "macro_series",
    "Monthly price index levels in their newest revision",
    (
        *_OBSERVATION_KEY_FIELDS,
        *_double_fields(obs_value="Index level; null where the feed gave no number"),
    ),
    key=("series", "obs_date"),
    date_column="obs_date",
    grain="year",
)
INDEX_CLOSES = Table(
    "index_closes",
    "Daily closes of equity indexes",
    (
        _SERIES_FIELD,
        described_field("bar_date", DateType(), "Trading day"),
        *_double_fields(close_price="Unadjusted close"),
    ),
    key=("series", "bar_date"),
    date_column="bar_date",
    grain="month",
)

_CHAIN_DAY_FIELDS = (
    _SERIES_FIELD,
    described_field("block_date", StringType(), "UTC day of the blocks, yyyy-MM-dd"),
)
_TOTAL_TRANSACTIONS = described_field(
    "total_transactions", LongType(), "Transactions in the day's blocks"
)
DAILY_TRANSACTIONS = Table(
    "daily_transactions",
    "Transactions per chain and day",
    (*_CHAIN_DAY_FIELDS, _TOTAL_TRANSACTIONS),
    key=("series", "block_date"),
    date_column="block_date",
)
IMPORTED_PRICES = replace(
    DAILY_PRICES, name="imported_prices", description="Daily prices read from CSV files"
)
QUARANTINED_LINES = Table(
    "rejects/imported_prices",
    "CSV files and lines that do not fit the price schema",
    (
        described_field("file_id", LongType(), "File that the line is in"),
        _SERIES_FIELD,
        described_field(
            "line_no", IntegerType(), "Place among the non-empty lines; the header is 0"
        ),
        described_field("line", StringType(), "The line as it stands in the file"),
        _REASON_FIELD,
    ),
    key=("file_id", "line_no"),
    date_column=None,
)


def build_rejects_table(table: Table) -> Table:
    """Define the rejects table for responses that were not loaded into ``table``."""
    return Table(
        f"rejects/{table.name}",
        f"Responses that were not loaded into {table.name}",
        (
            _PAYLOAD_ID_FIELD,
            _SERIES_FIELD,
            described_field("fetched_at", TimestampType(), "When the response landed"),
            described_field(
                "http_status",
                IntegerType(),
                "Status of the response; null after a timeout",
            ),
            _REASON_FIELD,
        ),
        key=("payload_id",),
        date_column=None,
    )


# Tables derived from the ingested data.


def _build_indicator_table(name: str, description: str, *fields: StructField) -> Table:
    """Define an indicator table partitioned by quarter.

    Quarterly partitions let the panel prune old data and are few enough to write without a shuffle.
    """
    return Table(
        name, description, (*_BAR_KEY_FIELDS, *fields), grain="quarter", gathered=False
    )


def build_ema_table(spans: Iterable[int]) -> Table:
    """Define the exponential moving average table with one column per span."""
    return replace(EMA, fields=(*_BAR_KEY_FIELDS, _PRICE, *_ema_fields(spans)))


SMA = replace(
    _build_indicator_table(
        "sma", "Simple moving averages of the daily close", _PRICE, *_SMA_FIELDS
    ),
    newest_first=True,
)
EMA = _build_indicator_table(
    "ema", "Exponential moving averages of the daily close", _PRICE, *_EMA_FIELDS
)
MACD = _build_indicator_table(
    "macd", "Moving average convergence and divergence", *_MACD_FIELDS
)
RSI = _build_indicator_table(
    "rsi", "Relative strength of the daily close", *_RSI_FIELDS
)
BOLLINGER_BANDS = _build_indicator_table(
    "bollinger_bands", "Bollinger bands around the daily close", _PRICE, *_BAND_FIELDS
)
INDICATOR_TABLES = (SMA, EMA, RSI, MACD, BOLLINGER_BANDS)
WEEKLY_SMA = Table(
    "weekly_sma",
    "50-week average of weekly coin closes",
    (
        _SERIES_FIELD,
        described_field("week_end", DateType(), "Sunday that ends the week"),
        *_double_fields(sma50_close="Mean of the last 50 weekly closes"),
    ),
    key=("series", "week_end"),
    date_column="week_end",
)
RESIDUAL_DOMINANCE = Table(
    "residual_dominance",
    "Market share outside the two majors, per snapshot",
    (
        *_SNAPSHOT_KEY_FIELDS,
        *(
            field
            for field in _SNAPSHOT_VALUE_FIELDS
            if field.name.endswith("_dominance")
        ),
        *_double_fields(others_dominance="Share of all other coins, in percent"),
    ),
    key=("payload_id",),
    date_column="status_timestamp",
)
EX_MAJORS_RATIO = Table(
    "ex_majors_ratio",
    "Market cap outside the two majors relative to btc's, per snapshot",
    (
        *_SNAPSHOT_KEY_FIELDS,
        *_double_fields(
            total_three_divided_btc="Cap of all other coins over btc's cap"
        ),
    ),
    key=("payload_id",),
    date_column="status_timestamp",
)

_TICK_FIELDS = (
    *_POINT_FIELDS,
    *_double_fields(price="Quoted price, in US dollars"),
    _CLOSE_DATE_FIELD,
)
CLEAN_TICKS = Table(
    "clean_ticks",
    "The live feed with corrections applied and spikes removed",
    _TICK_FIELDS,
    ("point_id",),
)
QUOTE_SPIKES = Table(
    "quote_spikes",
    "Quotes that lie too far from those around them",
    (
        *_TICK_FIELDS,
        *_double_fields(frame_median="Median price of the quote and those around it"),
    ),
    key=("point_id",),
)

# Tables maintained incrementally across runs.

MERGED_PRICES = Table(
    "merged_prices",
    "Daily prices, with history that the feed no longer serves",
    (
        *_BAR_KEY_FIELDS,
        *_PRICES,
        described_field("merge_action", StringType(), "inserted, updated or kept"),
    ),
    grain="month",
)
INDICATORS = Table(
    "indicators",
    "All indicators of every closed bar",
    (
        *_BAR_KEY_FIELDS,
        _PRICE,
        *_SMA_FIELDS,
        *_EMA_FIELDS,
        *_RSI_FIELDS,
        *_MACD_FIELDS,
        *_BAND_FIELDS,
    ),
    grain="month",
    buckets=SERIES_BUCKETS,
)
_INTERMEDIATE_STATE_FIELDS = _double_fields(
    unpriced_bars="Bars since the last price",
    avg_gain="Span-14 exponential average of the rises",
    avg_loss="Span-14 exponential average of the falls",
)
_RUNNING_STATE = described_field(
    "carry",
    StructType(
        [_PRICE, *_EMA_FIELDS, MACD.schema["signal_line"], *_INTERMEDIATE_STATE_FIELDS]
    ),
    "Running averages after the newest bar",
)
INDICATOR_STATE = Table(
    "indicator_state",
    "What each series' next bar needs to know of its history",
    (
        _SERIES_FIELD,
        _RUNNING_STATE,
        described_field(
            "recent_bars",
            _dated_array_type("price"),
            "The bars that a later window can still reach",
        ),
    ),
    key=("series",),
    date_column=None,
    buckets=SERIES_BUCKETS,
)
REPORT_HISTORY = Table(
    "report_history",
    "Every technical analysis report issued",
    (
        _AS_OF_FIELD,
        described_field("run_time", TimestampType(), "When the report was issued"),
        *_BAR_KEY_FIELDS,
        _PRICE,
        *_VERDICT_FIELDS,
        described_field("report", StringType(), "Text of the report"),
    ),
    key=("as_of", "run_time", "series"),
    date_column="as_of",
    grain="day",
)
VERDICT_HISTORY = Table(
    "verdict_history",
    "Each series' verdict as every daily run saw it",
    (_AS_OF_FIELD, *_BAR_KEY_FIELDS, _PRICE, EMA.schema["ema_200"], *_VERDICT_FIELDS),
    key=("as_of", "series"),
    date_column="as_of",
    grain="day",
)

# Tables maintained by the streaming jobs.

_SOURCE_POINT_SCHEMA = (
    StructType()
    .add("ts", TimestampType())
    .add("id", LongType())
    .add("value", DoubleType())
)
_SOURCE_POINT_FIELDS = tuple(
    described_field(
        f"{name}_stamp",
        _SOURCE_POINT_SCHEMA,
        f"The point that {name} came from; a later one replaces it",
    )
    for name in PRICE_MEASURES
)
LIVE_CLOSES = Table(
    "live_closes",
    "Daily prices from the quote stream, late points included",
    (*_BAR_KEY_FIELDS, *_PRICES, *_SOURCE_POINT_FIELDS),
    grain="day",
)
CHART_CLOSES = replace(
    LIVE_CLOSES,
    name="chart_closes",
    description="Daily prices from chart responses as they land",
    grain="month",
    buckets=SERIES_BUCKETS,
)
PENDING_CLOSES = replace(
    LIVE_CLOSES,
    name="pending_closes",
    description="Daily prices from the quotes that came in time",
)
PUBLISHED_CLOSES = Table(
    "published_closes",
    "Daily prices as published once, after the day",
    (*_BAR_KEY_FIELDS, *_PRICES),
    grain="day",
)
LATE_POINTS = Table(
    "late_points",
    "Quotes that missed the publication of their day",
    (
        *_POINT_FIELDS,
        described_field("received_at", TimestampType(), "When the quote arrived"),
        *_PRICES,
        _CLOSE_DATE_FIELD,
    ),
    key=("point_id",),
    grain="month",
)
STREAMED_INDICATORS = Table(
    "streamed_indicators",
    "Exponential averages, MACD and RSI of daily bars as they arrive",
    (*_BAR_KEY_FIELDS, _PRICE, *_EMA_FIELDS, *_MACD_FIELDS, *_RSI_FIELDS),
    grain="month",
)
STREAMED_INDICATOR_STATE = Table(
    "streamed_indicator_state",
    "Where each series of streamed_indicators goes on from",
    (*_BAR_KEY_FIELDS, _RUNNING_STATE),
    key=("series",),
    buckets=SERIES_BUCKETS,
)


def build_open_bars_table(table: Table) -> Table:
    """Define the staging table that buffers bars for ``table`` until their day has closed."""
    description = (
        f"Bars that wait for their day to close before they go into {table.name}"
    )
    return Table(
        f"open_bars/{table.name}", description, (*_BAR_KEY_FIELDS, _PRICE, _VOLUME)
    )


QUOTE_CLOSES = replace(
    LIVE_CLOSES,
    name="quote_closes",
    description="The daily prices behind quote_indicators",
    buckets=SERIES_BUCKETS,
)
QUOTED_DAYS = Table(
    "quoted_days",
    "Where each series' rows of quote_closes are, so that a repair opens no other partition",
    (
        _SERIES_FIELD,
        described_field(
            "days", ArrayType(DateType()), "The close dates that have a row"
        ),
    ),
    key=("series",),
    date_column=None,
    buckets=SERIES_BUCKETS,
)
QUOTE_INDICATORS = replace(
    STREAMED_INDICATORS,
    name="quote_indicators",
    description="Daily exponential averages, MACD and RSI straight from the quote stream",
    fields=(*STREAMED_INDICATORS.fields, *_INTERMEDIATE_STATE_FIELDS),
    grain="day",
    buckets=SERIES_BUCKETS,
)
LIVE_SNAPSHOTS = replace(
    MARKET_SNAPSHOTS,
    name="live_snapshots",
    description="Whole-market snapshots as they land",
)
LIVE_TRANSACTIONS = replace(
    DAILY_TRANSACTIONS,
    name="live_transactions",
    description="Blocks and transactions per chain and day, as blocks arrive",
    fields=(
        *_CHAIN_DAY_FIELDS,
        described_field("block_count", LongType(), "Blocks of the day"),
        _TOTAL_TRANSACTIONS,
        described_field(
            "last_batch", LongType(), "Number of the last batch that is in the totals"
        ),
    ),
    grain="month",
    buckets=SERIES_BUCKETS,
)

_ALERT_DATE = described_field("alert_date", DateType(), "UTC day of the quote")
DAILY_BANDS = Table(
    "daily_bands",
    "The bands that each day's quotes are held to: those of the day before",
    (
        _SERIES_FIELD,
        _ALERT_DATE,
        *(f for f in _BAND_FIELDS if f.name in ("upper_band", "lower_band")),
    ),
    key=("series", "alert_date"),
    date_column="alert_date",
    grain="day",
)
WAITING_QUOTES = Table(
    "waiting_quotes",
    "Quotes that came before the closes that their bands rest on",
    (*_POINT_FIELDS, _PRICE, _ALERT_DATE),
    key=("point_id",),
    date_column="alert_date",
    grain="day",
)
_BREACH_FIELDS = (
    _ALERT_DATE,
    described_field("band_side", StringType(), "upper or lower"),
    *_double_fields(band_value="The previous day's band on that side"),
)
BAND_BREACHES = Table(
    "band_breaches",
    "Every quote outside the previous day's Bollinger bands",
    (*_POINT_FIELDS, _PRICE, *_BREACH_FIELDS),
    key=("point_id",),
    date_column="alert_date",
    grain="day",
)
BAND_ALERTS = Table(
    "band_alerts",
    "One alert per series, day and side on which quotes left the bands",
    (
        _SERIES_FIELD,
        *_BREACH_FIELDS,
        described_field("breach_count", LongType(), "Quotes beyond the band"),
        described_field("first_ts", TimestampType(), "Time of the earliest of them"),
        *_double_fields(first_price="Price of the earliest of them"),
    ),
    key=("series", "alert_date", "band_side"),
    date_column="alert_date",
    grain="day",
)
SENTIMENT_BOARD_STATE = replace(INDICATOR_STATE, name="sentiment_board_state")
SENTIMENT_BOARD = Table(
    "sentiment_board",
    "Each series' current verdict",
    (
        *_BAR_KEY_FIELDS,
        _PRICE,
        *_VERDICT_FIELDS,
        described_field(
            "recent_volumes",
            _dated_array_type("total_volume"),
            "Volumes behind the volume signal",
        ),
    ),
    key=("series",),
    buckets=SERIES_BUCKETS,
)
