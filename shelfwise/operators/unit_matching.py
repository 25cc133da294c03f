"""Match two queues of units, such as stock received and stock issued, unit by unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.costs import QTY


def match_units(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Match the nth unit given with the nth unit taken, per key.

    ``rows`` has ``qty`` above 0 and either ``giver`` or ``taker`` set; each side stands in line by ``order``. Every row
    ends at a place on its own line, and the ends of both lines cut them into stretches that have one giver and one
    taker. Adds ``units`` (the stretch that a row closes), ``unit_giver`` and ``unit_taker``; one of these is NULL where one line is
    longer. The two lines are merged by one sort per key, so the work grows with the rows, not with their pairs.
    """
    own_line = Window.partitionBy(*keys, F.col("giver").isNull()).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    from_end = Window.partitionBy(*keys).orderBy(F.desc("_end"))
    so_far = from_end.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_end", F.sum("qty").over(own_line)).withColumns({
        "units": (F.col("_end") - F.coalesce(F.lead("_end").over(from_end), F.lit(0))).cast(QTY),
        "unit_giver": F.last("giver", ignorenulls=True).over(so_far),
        "unit_taker": F.last("taker", ignorenulls=True).over(so_far),
    }).drop("_end")
