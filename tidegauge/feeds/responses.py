"""Validate raw responses: parse each body once and give invalid ones a rejection reason."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, transform, when

from tidegauge.functions.documents import parse_object
from tidegauge.session import cached
from tidegauge.sources.schema import Table
from tidegauge.sources.tables import build_rejects_table


@dataclass(frozen=True)
class Feed:
    """The schema and validation rules for a feed's responses.

    ``fields`` is the DDL schema of the JSON body, and ``decode`` converts that struct to typed
    values. ``flaws`` maps each rejection reason to a SQL predicate on the decoded ``body``; the
    first matching reason is recorded.
    """

    fields: str
    flaws: Mapping[str, str]
    decode: Callable[[Column], Column] | None = None


def validate_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``payload`` with its decoded ``body`` and a rejection ``reason`` (null if valid)."""
    bodies = array(parse_body(feed))
    if feed.decode:
        bodies = transform(
            bodies, lambda body: when(body.isNotNull(), feed.decode(body))
        )
    # The explode blocks predicate pushdown, which would re-parse the body for each filter.
    parsed_df = responses.withColumn("body", explode(bodies))
    return parsed_df.withColumn("reason", get_rejection_reason(feed)).drop("payload")


def parse_body(feed: Feed) -> Column:
    """Parse ``payload`` with the feed's schema. Return null on failure or a non-200 status."""
    return parse_object(expr("IF(http_status = 200, payload, NULL)"), feed.fields)


def get_rejection_reason(feed: Feed) -> Column:
    """Return the rejection reason, or null if valid. Requires ``payload`` and decoded ``body``."""
    rejection_rules = {
        "no answer": "http_status IS NULL",
        "error status": "http_status != 200",
        "empty body": "payload IS NULL OR payload = ''",
        "not a JSON object": "body IS NULL AND json_object_keys(payload) IS NULL",
        "does not fit the declared schema": "body IS NULL",
        **feed.flaws,
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return expr(f"CASE {when_clauses} END")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return validated_df.filter("reason IS NULL").drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return one row per rejected response, with its rejection reason."""
    series_expr = (
        "series"
        if "series" in validated_df.columns
        else "CAST(NULL AS STRING) AS series"
    )
    audit_df = validated_df.selectExpr(
        "payload_id", series_expr, "fetched_at", "http_status", "reason"
    )
    return audit_df.filter("reason IS NOT NULL").distinct()


def decode_valid_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the decoded valid responses, for analyses that do not record rejects."""
    return filter_accepted(
        validate_responses(responses.filter("http_status = 200"), feed)
    )


@contextmanager
def loading(
    responses: DataFrame,
    feed: Feed,
    table: Table,
    record: Callable[[Table, DataFrame], None],
) -> Iterator[DataFrame]:
    """Write the rejected responses, then yield the valid ones for loading into ``table``.

    ``record`` is the store method that writes the rejects. Both outputs share one cached parse.
    """
    with cached(validate_responses(responses, feed)) as validated_df:
        record(build_rejects_table(table), filter_rejected(validated_df))
        yield filter_accepted(validated_df)
