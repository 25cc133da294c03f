"""Read-only extracts from operational databases over JDBC, and appends back to them.

A date range is read as one JDBC partition per day (``predicates``), so the
source database serves the days in parallel and each task holds one day's
rows; ``fetchsize`` streams rows in batches. Spark pushes the selected
columns and further filters into each day's query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date


def day_predicates(day_col: str, start, end, text_days: bool = True) -> list[str]:
    """One WHERE predicate per day of ``[start, end]``; days as ``YYYYMMDD`` text or as DATE values."""
    start, end = as_date(start), as_date(end)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    if text_days:
        return [f"{day_col} = '{d:%Y%m%d}'" for d in days]
    return [f"{day_col} = DATE '{d.isoformat()}'" for d in days]


def read_range(spark: SparkSession, url: str, table: str, day_col: str, start, end,
               properties: dict | None = None, fetchsize: int = 5000, text_days: bool = True) -> DataFrame:
    """Rows of ``table`` whose day is in ``[start, end]``, one partition per day."""
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=day_predicates(day_col, start, end, text_days),
                           properties=props)


def union_companies(extracts: dict[str, DataFrame], companies=None) -> DataFrame:
    """The same extract from each chosen company's source, labelled with the company.

    ``companies`` defaults to all; naming a company with no source is an error.
    """
    chosen = list(extracts) if companies is None else list(companies)
    unknown = [c for c in chosen if c not in extracts]
    if unknown:
        raise ValueError(f"no source for companies {unknown}")
    out = None
    for c in chosen:
        df = extracts[c].withColumn("company", F.lit(c))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 2000) -> None:
    """Insert rows into a database table with no deduplication, in batches."""
    props = {"batchsize": str(batchsize), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)
