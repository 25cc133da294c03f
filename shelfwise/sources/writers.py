"""Writing partitioned Parquet tables: create from a declared schema, replace touched partitions.

A partition rewrite first materializes the new rows with a reliable
``checkpoint()`` in the shared checkpoint folder. That cuts the lineage back
to the table being rewritten (Spark refuses to overwrite a path it is still
reading from) and gives a durable copy if an executor is lost while the
partitions are being replaced. Partitions are then replaced with dynamic
partition overwrite, so untouched partitions are never rewritten. A touched
partition that ends with no rows is emptied with a static ``INSERT
OVERWRITE`` of no rows, the one form of overwrite that removes a partition's
files without writing new ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.session import checkpoint_root


def _is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing lies at its path; any other failure must not pass for an empty table."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its declared schema, so partition values keep their declared types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_partitions(spark: SparkSession, path: str, schema: StructType, values: dict[str, list]) -> DataFrame:
    """Read only the listed partition values of a partitioned table, by path glob.

    ``values`` maps each partition column, in folder order, to the values to
    read (``None`` for all). Only the matching folders are listed, so the
    cost of opening the table follows the window read, not the table's
    history. A glob that matches nothing gives an empty table.
    """
    parts = []
    for col, vals in values.items():
        if vals is None:
            parts.append(f"{col}=*")
        else:
            texts = sorted({v.isoformat() if isinstance(v, dt.date) else str(v) for v in vals})
            if not texts:
                return spark.createDataFrame([], schema)
            parts.append(f"{col}={texts[0]}" if len(texts) == 1 else f"{col}={{{','.join(texts)}}}")
    pattern = f"{path.rstrip('/')}/{'/'.join(parts)}"
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(pattern)
        return df.select(*schema.fieldNames())
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def read_days(spark: SparkSession, path: str, schema: StructType, start, end) -> DataFrame:
    """The company-day partitions of ``[start, end]`` of a table partitioned by company and day."""
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    return read_partitions(spark, path, schema, {"company": None, "day": days}).where(
        F.col("day").between(F.lit(start), F.lit(end)))


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_cols=(), recreate: bool = False) -> None:
    """Create an empty table with the declared schema when absent (or always, with ``recreate``)."""
    if not recreate:
        try:
            spark.read.schema(schema).parquet(path).limit(0).collect()
            return
        except AnalysisException as error:
            if not _is_missing(error):
                raise
    # Static, as a dynamic overwrite without rows would replace no partition.
    (spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(path))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``df`` cast and ordered as the declared schema; missing ones are NULL."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, schema: StructType, partition_cols,
                       touched: DataFrame | None = None, staged: bool = False) -> None:
    """Replace the partitions present in ``rows``; also empty the ``touched`` partitions that got no rows.

    ``touched`` holds the partition values the caller rewrote (one row per
    partition). ``staged=True`` says ``rows`` does not read the table being
    rewritten: it is already checkpointed, or computed from other tables only.
    """
    checkpoint_root(spark)
    staged = conform(rows, schema) if staged else conform(rows, schema).checkpoint(eager=True)
    (rebalanced(staged, partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    if touched is not None:
        written = staged.select(*partition_cols).distinct()
        emptied = touched.select(*partition_cols).distinct().join(written, list(partition_cols), "left_anti")
        _empty_partitions(spark, path, schema, partition_cols, emptied)


def rebalanced(df: DataFrame, partition_cols) -> DataFrame:
    """Rows grouped by output partition before a partitioned write.

    The ``rebalance`` hint shuffles by the partition columns, so each table
    partition is written by few tasks (few files, not one per task and
    partition); adaptive execution splits a partition too large for one task
    and merges small ones.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def _sql_literal(v) -> str:
    if v is None:
        raise ValueError("cannot address a NULL partition value")
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, (int, float)):
        return str(v)
    return "'" + str(v).replace("'", "''") + "'"


def _empty_partitions(spark: SparkSession, path: str, schema: StructType, partition_cols, emptied: DataFrame) -> None:
    """Empty each listed partition with a static INSERT OVERWRITE of no rows.

    The list holds only partitions a load touched and left empty, which is a
    few per run (bounded by the days of the load window), so it is collected.
    """
    parts = emptied.collect()
    if not parts:
        return
    name = f"shelfwise_rewrite_{uuid.uuid4().hex[:10]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) "
              f"LOCATION '{path}'")
    try:
        data_cols = [f.name for f in schema.fields if f.name not in partition_cols]
        empty = spark.createDataFrame([], schema).select(*data_cols)
        view = f"{name}_empty"
        empty.createOrReplaceTempView(view)
        for p in parts:
            spec = ", ".join(f"{c} = {_sql_literal(p[c])}" for c in partition_cols)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {', '.join(data_cols)} FROM {view}")
        spark.catalog.dropTempView(view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def append(rows: DataFrame, path: str, schema: StructType, partition_cols=()) -> None:
    """Append rows with no deduplication."""
    rebalanced(conform(rows, schema), list(partition_cols)).write.mode("append").partitionBy(
        *partition_cols).parquet(path)
