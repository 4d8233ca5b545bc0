"""The daily entry point: sixteen jobs from landed feeds to stored tables."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cache, partial
from typing import Literal

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidegauge.defaults import resolve_run_date
from tidegauge.feeds import charts
from tidegauge.operators.indicators import BANDS, EMA, RSI, SMA, with_indicators
from tidegauge.plans import indicators, ingest, market
from tidegauge.plans.reading import read_closed_bars
from tidegauge.session import checkpoint
from tidegauge.sources import tables
from tidegauge.sources.files import Record
from tidegauge.sources.inputs import Inputs, Source, read_input, repartition_if_small
from tidegauge.sources.outputs import open_csv_store, open_warehouse
from tidegauge.sources.schema import Table
from tidegauge.sources.store import Store

log = logging.getLogger(__name__)

STORE_FACTORIES = {"prod": open_warehouse, "local": open_csv_store}

_OUTCOME_SCHEMA = pa.schema(
    {
        "job": pa.string(),
        "status": pa.string(),
        "row_count": pa.int64(),
        "complete_rows": pa.int64(),
        "first_date": pa.string(),
        "last_date": pa.string(),
    }
)


class RefreshError(RuntimeError):
    """Some jobs of a refresh failed. All the others have run."""


@dataclass(frozen=True)
class Job:
    """A step of the refresh: the table it writes, how, and the jobs whose tables it reads."""

    name: str
    table: Table
    run: Callable[[], object]
    after: tuple[str, ...] = ()


@dataclass(frozen=True)
class Outcome:
    """How a job ended, and what its table held then. The figures are None without a table.

    ``version`` names the content that the job wrote, and ``inputs`` its run date and the versions
    that it read, so that a restart can tell which tables rest on stale ones.
    """

    job: str
    status: Literal["done", "failed", "skipped"]
    seconds: float = 0.0
    error: str | None = None
    version: str | None = None
    inputs: Mapping[str, str | None] = field(default_factory=dict)
    row_count: int | None = None
    complete_rows: int | None = None
    first_date: str | None = None
    last_date: str | None = None


def daily_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = None,
    mode: str = "prod",
    resume: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Run the sixteen daily jobs and report what each of their tables holds.

    Mode ``prod`` writes Parquet tables, of which a failed job leaves the earlier one whole. With a
    ``database`` they are also published under that name in Spark's catalog, and the names follow
    every later write. Mode ``local`` overwrites one CSV folder per job instead.

    A failed job stops no other; once all have had their turn, ``RefreshError`` names the failures.
    ``resume`` then redoes only what they left missing or stale.
    """
    as_of = resolve_run_date(as_of)
    if mode not in STORE_FACTORIES:
        raise ValueError(
            f"mode must be one of {', '.join(STORE_FACTORIES)}, not {mode!r}"
        )
    if database and mode != "prod":
        raise ValueError(
            "Only the tables of mode prod can be registered in a database."
        )
    store = STORE_FACTORIES[mode](spark, output)
    jobs = build_daily_jobs(source, store, as_of)
    if database:
        store.publish(database, [job.table for job in jobs])
    outcomes = run_jobs(jobs, store, as_of, resume)
    failures = [
        f"{each.job} ({each.error})" for each in outcomes if each.status == "failed"
    ]
    if failures:
        raise RefreshError(f"Failed jobs: {'; '.join(failures)}")
    return outcomes_to_df(spark, outcomes).drop("status")


def build_daily_jobs(source: Source, store: Store, as_of: date) -> list[Job]:
    """The sixteen jobs, each listed after those it reads. Derived ones read ``store``'s tables.

    The three chart loads share one parse, and four indicator tables one pass over the prices. Each
    shared result is computed by the first job that needs it, so a list of jobs serves one run.
    """
    spark = store.spark
    prices = "ingest_market_chart"
    snapshots = "ingest_global_metrics"
    loaded = Inputs(
        readers={
            "daily_prices": lambda: repartition_if_small(
                store.read(tables.DAILY_PRICES), "series"
            ),
            "market_snapshots": partial(store.read, tables.MARKET_SNAPSHOTS),
        }
    )

    @_shared
    def all_charts() -> DataFrame:
        return charts.validate_market_and_supply_charts(
            read_input(spark, source, "chart_payloads")
        )

    def supply_charts() -> DataFrame:
        stablecoins = all_charts().filter("kind = 'stablecoin'")
        return stablecoins.withColumn("reason", stablecoins["supply_reason"])

    @_shared
    def indicator_rows() -> DataFrame:
        return with_indicators(
            read_closed_bars(spark, loaded, as_of), SMA | EMA | RSI | BANDS
        )

    def job(
        function: Callable[..., DataFrame], table: Table, *after: str, **options: date
    ) -> Job:
        run = partial(function, spark, loaded if after else source, store, **options)
        return Job(function.__name__, table, run, after)

    def chart_job(
        name: str, table: Table, screened: Callable, to_rows: Callable
    ) -> Job:
        return Job(
            name,
            table,
            lambda: ingest.load_validated_responses(screened(), to_rows, table, store),
        )

    def indicator_job(table: Table) -> Job:
        return Job(
            table.name, table, lambda: store.replace(table, indicator_rows()), (prices,)
        )

    reload = "reload_market_chart_partitioned"
    supply = "ingest_stablecoin_chart"
    return [
        chart_job(prices, tables.DAILY_PRICES, all_charts, charts.chart_closes),
        chart_job(reload, tables.LATEST_CHART, all_charts, charts.newest_chart_closes),
        chart_job(supply, tables.STABLECOINS, supply_charts, charts.supply_closes),
        job(ingest.ingest_global_metrics, tables.MARKET_SNAPSHOTS),
        job(ingest.ingest_asset_metric, tables.MVRV, as_of=as_of),
        job(ingest.ingest_sentiment_index, tables.FEAR_GREED),
        job(ingest.ingest_close_history, tables.INDEX_CLOSES, as_of=as_of),
        job(ingest.daily_transactions, tables.DAILY_TRANSACTIONS, as_of=as_of),
        job(indicators.weekly_sma, tables.WEEKLY_SMA, as_of=as_of),
        indicator_job(tables.SMA),
        indicator_job(tables.EMA),
        indicator_job(tables.RSI),
        indicator_job(tables.BOLLINGER_BANDS),
        job(market.residual_dominance, tables.RESIDUAL_DOMINANCE, snapshots),
        job(market.ex_majors_ratio, tables.EX_MAJORS_RATIO, snapshots, prices),
        Job("macd", tables.MACD, partial(indicators.macd_from_stored, store), ("ema",)),
    ]


def run_jobs(
    jobs: Sequence[Job], store: Store, as_of: date, resume: bool = False
) -> list[Outcome]:
    """Run each job once those it reads have ended, independent ones side by side.

    Outcomes are saved under ``_runs`` as they come. With ``resume``, a job is skipped if its last
    run was done for this ``as_of`` and the tables it reads have not been written since.
    """
    futures: dict[str, Future[Outcome]] = {}

    def settle(job: Job) -> Outcome:
        versions = {name: futures[name].result().version for name in job.after}
        inputs = {"as_of": str(as_of), **versions}
        record = Record(store.spark, f"{store.root}/_runs/{job.name}")
        saved = record.read()
        is_current = saved and saved["status"] == "done" and saved["inputs"] == inputs
        if resume and is_current and store.exists(job.table):
            log.info("%s: skipped, its table is current", job.name)
            return replace(Outcome(**saved), status="skipped", seconds=0.0)
        if saved:
            # From here on the saved outcome may no longer describe the table.
            record.write(None)
        outcome = replace(_run_and_validate_job(job, store), inputs=inputs)
        record.write(asdict(outcome))
        return outcome

    started = time.monotonic()
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in jobs:
            futures[job.name] = pool.submit(
                inheritable_thread_target(store.spark)(settle), job
            )
    log.info("Refresh for %s ended after %.1f s", as_of, time.monotonic() - started)
    return [future.result() for future in futures.values()]


def outcomes_to_df(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    """One row per outcome: the job, its status and the figures of its table."""
    rows = pa.Table.from_pylist(
        [asdict(outcome) for outcome in outcomes], _OUTCOME_SCHEMA
    )
    return spark.createDataFrame(rows).selectExpr(
        "* EXCEPT (first_date, last_date)",
        "date(first_date) AS first_date",
        "date(last_date) AS last_date",
    )


def _shared(plan: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Compute a plan's rows into the shared folder on the first call, for which the others wait."""
    lock = threading.Lock()
    computed = cache(lambda: checkpoint(plan()))

    def rows() -> DataFrame:
        with lock:
            return computed()

    return rows


def _run_and_validate_job(job: Job, store: Store) -> Outcome:
    """Run a job and validate its table: by what the write counted, or else by reading it back."""
    log.info("%s: started", job.name)
    started = time.monotonic()
    try:
        with store.tallying(job.table, _table_stats_sql(job.table)) as tallied:
            job.run()
        figures = tallied or _measure(job.table, store)
    except Exception as error:
        log.exception("%s: failed", job.name)
        cause = f"{type(error).__name__}: {error}".splitlines()[0]
        earlier = _get_existing_table_stats(job.table, store)
        return Outcome(job.name, "failed", time.monotonic() - started, cause, **earlier)
    seconds = time.monotonic() - started
    stored = figures["row_count"]
    level = logging.INFO if stored else logging.WARNING
    log.log(level, "%s: stored %d rows in %.1f s", job.name, stored, seconds)
    return Outcome(job.name, "done", seconds, version=uuid.uuid4().hex, **figures)


def _table_stats_sql(table: Table) -> list[str]:
    """SQL for the figures of a table that an outcome holds."""
    complete = " AND ".join(f"{name} IS NOT NULL" for name in table.columns)
    return [
        "count(*) AS row_count",
        f"count_if({complete}) AS complete_rows",
        f"string(min(date({table.date_column}))) AS first_date",
        f"string(max(date({table.date_column}))) AS last_date",
    ]


def _measure(table: Table, store: Store) -> dict[str, object]:
    return store.read(table).selectExpr(*_table_stats_sql(table)).first().asDict()


def _get_existing_table_stats(table: Table, store: Store) -> dict[str, object]:
    try:
        return _measure(table, store) if store.exists(table) else {}
    except Exception:
        log.exception("The earlier table %s cannot be read", table.name)
        return {}
