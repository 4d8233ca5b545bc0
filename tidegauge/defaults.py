"""Default job arguments.

Jobs never read the system clock: a run depends only on its inputs and its ``as_of`` date, so it
is reproducible. Only the CLI falls back to the current date.
"""

import os
from datetime import UTC, date, datetime, time

# Environment variable a scheduler can set to supply the run date for all jobs in a process.
RUN_DATE_VARIABLE = "TIDEGAUGE_AS_OF"

# Scheduled time of the daily run, in UTC.
RUN_TIME = time(9, 0)

# Measure columns of a quote or daily bar.
PRICE_MEASURES = ("price", "market_cap", "total_volume")

# Market-wide reference series.
BTC = "btc"
ETH = "eth"
BROAD_INDEX = "idx-broad"
CORE_CPI = "cpi-core"


def resolve_run_date(as_of: date | None) -> date:
    """Return the run date from ``as_of``, falling back to the environment variable.

    The run date is still an open trading day, so it has no closing price yet.
    """
    if as_of is not None:
        return as_of
    if not os.environ.get(RUN_DATE_VARIABLE):
        raise ValueError(
            f"The job needs its run date: pass as_of, or set {RUN_DATE_VARIABLE}."
        )
    return date.fromisoformat(os.environ[RUN_DATE_VARIABLE])


def resolve_utc_run_time(as_of: date, run_time: datetime | None) -> datetime:
    """Return the run time in UTC, defaulting to ``RUN_TIME`` on ``as_of``.

    Naive datetimes are treated as UTC.
    """
    run_time = run_time or datetime.combine(as_of, RUN_TIME)
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)
