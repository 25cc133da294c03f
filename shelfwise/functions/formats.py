"""Report-ready text for durations, delays and amounts, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_text(micros) -> Column:
    """Whole microseconds as ``45.0s`` under a minute, ``12.5m`` under an hour, else ``1.50h``; NULL stays NULL.

    Decimal arithmetic keeps values exact, and ties round to the even digit.
    """
    exact = _col(micros).cast("decimal(20,0)")

    def text(unit: int, decimals: int, mark: str) -> Column:
        return F.concat(F.bround(exact / F.lit(unit).cast("decimal(10,0)"), decimals).cast("string"), F.lit(mark))

    return (F.when(exact < 60_000_000, text(1_000_000, 1, "s"))
            .when(exact < 3_600_000_000, text(60_000_000, 1, "m"))
            .otherwise(text(3_600_000_000, 2, "h")))


def delay_text(minutes) -> Column:
    """Minutes (rounded half to even) as ``45m``, ``6h 53m`` / ``6h``, or ``1d 2h`` / ``1d``."""
    total = F.bround(_col(minutes).cast("double"), 0).cast("bigint")
    hours, mins = F.floor(total / 60), total % 60
    days, hrs = F.floor(hours / 24), hours % 24
    under_day = F.when(mins != 0, F.format_string("%dh %dm", hours, mins)).otherwise(F.format_string("%dh", hours))
    over_day = F.when(hrs != 0, F.format_string("%dd %dh", days, hrs)).otherwise(F.format_string("%dd", days))
    return (F.when(total.isNull(), F.lit(None).cast("string"))
            .when(total < 60, F.format_string("%dm", total))
            .when(hours < 24, under_day)
            .otherwise(over_day))


def thousands_dot(amount) -> Column:
    """An amount rounded to a whole number with ``.`` as thousands separator (``1.469.196``)."""
    return F.translate(F.format_number(F.round(_col(amount).cast("double"), 0), 0), ",", ".")
