"""Cost and value rules for stock and sales measures (decimal-safe, no floats)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QTY = "decimal(18,4)"
MONEY = "decimal(18,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c, t: str = QTY) -> Column:
    return _col(c).cast(t)


def zero(t: str = QTY) -> Column:
    return F.lit(0).cast(t)


def nz(c, t: str = QTY) -> Column:
    """NULL as 0."""
    return F.coalesce(_col(c).cast(t), zero(t))


def nonzero(c) -> Column:
    """NULL when the value is 0, so ``coalesce`` skips it."""
    c = _col(c)
    return F.when(c != 0, c)


def first_nonzero(*cols) -> Column:
    """First value that is neither NULL nor 0, else 0."""
    return F.coalesce(*[nonzero(c) for c in cols], F.lit(0)).cast(MONEY)


def repair_daily_cost(cost, qty, unit_cost) -> Column:
    """If the booked cost is 0 and quantity sold is positive, use quantity x unit cost."""
    cost, qty, unit_cost = _col(cost), _col(qty), _col(unit_cost)
    return F.when((cost == 0) & (qty > 0), (qty * unit_cost).cast(MONEY)).otherwise(cost).cast(MONEY)


def stock_value_cost(unit_cost, last_cost) -> Column:
    """Unit cost when non-zero and non-NULL, else the last cost."""
    unit_cost = _col(unit_cost)
    return F.when(unit_cost.isNotNull() & (unit_cost != 0), unit_cost).otherwise(_col(last_cost))


def pct(numer, denom, zero_value=None) -> Column:
    """``100 x numer / denom`` as a double; ``zero_value`` (default NULL) when denom is 0 or NULL."""
    numer, denom = _col(numer).cast("double"), _col(denom).cast("double")
    value = F.when(denom != 0, F.lit(100.0) * numer / denom)
    if zero_value is not None:
        value = F.coalesce(value, F.lit(float(zero_value)))
    return value
