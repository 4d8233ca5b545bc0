"""Parse market chart responses, which hold one array of ``[epoch_ms, value]`` pairs per measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_millis,
    transform,
    when,
)

from tidegauge.defaults import PRICE_MEASURES
from tidegauge.feeds.responses import Feed, parse_body, get_rejection_reason
from tidegauge.functions.dates import EPOCH_SECONDS_RANGE
from tidegauge.operators.ranking import get_last_n_rows
from tidegauge.operators.resample import daily_close

# Maps each measure to its array field in the response.
MEASURE_ARRAY_FIELDS = {
    "price": "prices",
    "market_cap": "market_caps",
    "total_volume": "total_volumes",
}
SUPPLY_MEASURES = ("market_cap", "total_volume")


def _build_chart_feed(measures: Sequence[str]) -> Feed:
    array_fields = [MEASURE_ARRAY_FIELDS[measure] for measure in measures]
    min_ms, max_ms = (seconds * 1000 for seconds in EPOCH_SECONDS_RANGE)
    is_valid_pair = (
        f"size(p) = 2 AND p[0] = rint(p[0]) AND p[0] >= {min_ms} AND p[0] <= {max_ms}"
    )
    rejection_rules = {
        f"no {name} array": f"body.{name} IS NULL" for name in array_fields
    }
    for name in array_fields:
        rejection_rules[f"bad pair in {name}"] = (
            f"exists(body.{name}, p -> ({is_valid_pair}) IS NOT TRUE)"
        )
    return Feed(
        ", ".join(f"{name} ARRAY<ARRAY<DOUBLE>>" for name in array_fields),
        rejection_rules,
    )


MARKET_CHART = _build_chart_feed(PRICE_MEASURES)
SUPPLY_CHART = _build_chart_feed(SUPPLY_MEASURES)
_PRICES_LAST_CHART = _build_chart_feed((*SUPPLY_MEASURES, "price"))


def validate_market_and_supply_charts(responses: DataFrame) -> DataFrame:
    """Validate against ``MARKET_CHART`` and add a ``supply_reason`` based on ``SUPPLY_CHART``.

    Both checks share one parse. A stablecoin response that fails the market chart schema is parsed
    again, because the error may be in the prices, which are not needed for supply.
    """
    null_prices = lit(None).cast("array<array<double>>")
    supply_bodies = transform(
        array(parse_body(SUPPLY_CHART)),
        lambda body: body.withField("prices", null_prices),
    )
    is_stablecoin = col("kind") == "stablecoin"
    fallback_bodies = when(is_stablecoin & col("body").isNull(), supply_bodies)
    return (
        responses.withColumn("body", explode(array(parse_body(_PRICES_LAST_CHART))))
        .withColumn("reason", get_rejection_reason(MARKET_CHART))
        .withColumn("body", explode(fallback_bodies.otherwise(array("body"))))
        .withColumn(
            "supply_reason", when(is_stablecoin, get_rejection_reason(SUPPLY_CHART))
        )
        .drop("payload")
    )


def align_metrics(
    charts: DataFrame, measures: Sequence[str] = PRICE_MEASURES
) -> DataFrame:
    """Return one row per valid response and timestamp ``ts_ms`` present in all of its arrays.

    This is an inner join on the timestamp, evaluated within each response row to avoid a shuffle.
    Arrays with identical, unique timestamps are zipped; all others use a sort-merge join. If an
    array has duplicate timestamps, the last non-null value is used.
    """
    array_fields = [MEASURE_ARRAY_FIELDS[measure] for measure in measures]
    zip_sql = f"arrays_zip({', '.join(f'body.{name}' for name in array_fields)})"
    points_sql = f"inline(IF({_arrays_aligned_sql(*array_fields)}, {zip_sql}, {_merge_join_sql(array_fields)}))"
    value_exprs = (
        f"{MEASURE_ARRAY_FIELDS[measure]}[1] AS {measure}" for measure in measures
    )
    return (
        charts.selectExpr("payload_id", "series", points_sql)
        .selectExpr(
            "payload_id",
            "series",
            f"bigint({array_fields[0]}[0]) AS ts_ms",
            *value_exprs,
        )
        .filter("ts_ms IS NOT NULL")
    )


def _arrays_aligned_sql(first_field: str, *other_fields: str) -> str:
    """Build SQL checking that the arrays have identical, unique timestamps in the same order."""
    timestamps_sql = "transform(body.{}, p -> bigint(p[0]))".format
    same_size = "".join(
        f"size(body.{name}) = size(body.{first_field}) AND " for name in other_fields
    )
    same_timestamps = "".join(
        f"{timestamps_sql(name)} = ms AND " for name in other_fields
    )
    return same_size + _let_binding_sql(
        "ms",
        timestamps_sql(first_field),
        f"{same_timestamps}size(array_distinct(ms)) = size(ms)",
    )


def _merge_join_sql(array_fields: Sequence[str]) -> str:
    """Build SQL to sort-merge join the arrays: one struct of pairs per match, nulls elsewhere."""
    entry_sql = "struct(p[0] AS ms, {} AS side, IF(p[1] IS NULL, -1, i) AS rank, p AS pair)".format
    tagged_arrays = (
        f"transform(body.{name}, (p, i) -> {entry_sql(n)})"
        for n, name in enumerate(array_fields)
    )
    sorted_entries = f"sort_array(concat({', '.join(tagged_arrays)}))"
    is_superseded = (
        "get(entries, i + 1).side <=> e.side AND get(entries, i + 1).ms = e.ms"
    )
    deduplicated = _let_binding_sql(
        "entries", sorted_entries, f"filter(entries, (e, i) -> NOT ({is_superseded}))"
    )
    # Each array now has unique timestamps, so a run with one entry from every array is a match.
    is_match = f"e.side = 0 AND get(best, i + {len(array_fields) - 1}).ms = e.ms"
    matched_pairs = ", ".join(
        f"best[i + {n}].pair AS {name}" for n, name in enumerate(array_fields)
    )
    return _let_binding_sql(
        "best",
        deduplicated,
        f"transform(best, (e, i) -> IF({is_match}, struct({matched_pairs}), NULL))",
    )


def _let_binding_sql(name: str, value_sql: str, result_sql: str) -> str:
    """Build SQL that evaluates ``value_sql`` once and binds it to ``name`` in ``result_sql``."""
    return f"transform(array({value_sql}), {name} -> {result_sql})[0]"


def extract_chart_points(
    charts: DataFrame, measures: Sequence[str] = PRICE_MEASURES
) -> DataFrame:
    """Return aligned points in the live quote schema. Later responses take precedence."""
    points = align_metrics(charts, measures).withColumnRenamed("payload_id", "point_id")
    return points.withColumn("ts", timestamp_millis("ts_ms"))


def chart_closes(
    charts: DataFrame, measures: Sequence[str] = PRICE_MEASURES
) -> DataFrame:
    """Compute daily closes from valid chart responses."""
    return daily_close(extract_chart_points(charts, measures), measures)


def supply_closes(charts: DataFrame) -> DataFrame:
    """Compute daily closes for market cap and volume only."""
    return chart_closes(charts, SUPPLY_MEASURES)


def newest_chart_closes(charts: DataFrame) -> DataFrame:
    """Compute daily closes using only the latest valid response for each series."""
    responses = charts.select("series", "payload_id", "body")
    return chart_closes(get_last_n_rows(responses, 1, order="payload_id"))
