"""SQL fragments for the window most operators use: partitioned by series and ordered by time."""

from __future__ import annotations

from collections.abc import Sequence

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def window_clause(
    partition_cols: Sequence[str] = ("series",), order: str = "close_date"
) -> str:
    """Build the window spec for ``OVER (...)``. Identical specs share a shuffle and a sort."""
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order}"


BY_DATE = window_clause()
