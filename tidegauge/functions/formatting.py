"""Number formats for the technical analysis report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit


@dataclass(frozen=True)
class NumberFormat:
    """Format a double column, rounding its exact binary value half to even. Null gives ``nan``."""

    decimals: int
    thousands: bool = False
    prefix: str = ""

    def __call__(self, column: str) -> Column:
        # Avoid format_string: it rounds the decimal representation half up, so 2.675 becomes 2.68.
        format_sql = f"format_number({column}, {self.decimals})"
        if not self.thousands:
            format_sql = f"replace({format_sql}, ',', '')"
        return concat(lit(self.prefix), expr(f"coalesce({format_sql}, 'nan')"))


DOLLARS = NumberFormat(2, thousands=True, prefix="$")
WHOLE_NUMBER = NumberFormat(0, thousands=True)
ONE_DECIMAL = NumberFormat(1)
TWO_DECIMALS = NumberFormat(2)
