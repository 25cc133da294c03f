"""Cleaned views of the raw source tables.

Each function takes a raw DataFrame and returns trimmed codes, parsed dates
and typed measures. Range arguments filter on the raw text first, so the
predicate reaches the Parquet scan, and only then parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY
from shelfwise.functions.dates import day_text, month_text, parse_day, parse_hhmm, parse_month, raw_day_between
from shelfwise.functions.text import clean_name, code

POS_CODES = (
    "company", "store", "warehouse", "till", "item", "variant", "unit", "doc_type", "doc_no",
    "invoice_no", "accum_doc", "seller", "customer", "branch",
)
POS_MEASURES = ("qty", "price", "discount", "gross", "net", "tax", "excise", "cost")


def pos_lines(raw: DataFrame, start=None, end=None) -> DataFrame:
    """POS lines with trimmed codes, a parsed ``day`` and ``time``; measures keep their NULLs.

    With a range, only lines whose raw day text is a valid day in it remain.
    """
    if start is not None:
        raw = raw.where(raw_day_between("day", start, end))
    cols = [F.col("line_id")]
    cols += [code(c).alias(c) for c in POS_CODES]
    cols += [parse_day("day").alias("day"), F.col("time").alias("time_raw"), parse_hhmm("time").alias("time")]
    cols += [F.col("seller_name"), F.col("loaded_at")]
    cols += [F.col(c).cast(QTY).alias(c) for c in POS_MEASURES]
    df = raw.select(*cols)
    return df.where(F.col("day").isNotNull()) if start is not None else df


def not_z(c: str | Column, keep_null: bool) -> Column:
    """Codes starting with ``Z`` are internal documents. NULL is kept or dropped as asked."""
    c = F.col(c) if isinstance(c, str) else c
    test = ~c.startswith("Z")
    return F.coalesce(test, F.lit(keep_null))


def main_warehouse(c: str | Column = "warehouse", store: str | Column | None = None) -> Column:
    """Main warehouses end in ``01``; with ``store``, the strict form is store code + ``01``."""
    c = F.col(c) if isinstance(c, str) else c
    if store is None:
        return c.endswith("01")
    store = F.col(store) if isinstance(store, str) else store
    return c == F.concat(store, F.lit("01"))


def stock_snapshots(raw: DataFrame, first=None, last=None) -> DataFrame:
    """Snapshot rows with trimmed codes, ``month`` as its first day and parsed dates.

    ``first`` and ``last`` are days whose months bound the rows; months are six-digit text, so text order is
    month order and the bounds reach the scan.
    """
    if first is not None:
        raw = raw.where(F.col("month") >= F.lit(month_text(first)))
    if last is not None:
        raw = raw.where(F.col("month") <= F.lit(month_text(last)))
    return raw.select(
        F.col("snapshot_id"),
        *[code(c).alias(c) for c in ("company", "store", "warehouse", "item", "variant")],
        parse_month("month").alias("month"),
        *[F.col(c).cast(QTY).alias(c) for c in ("available", "on_hand")],
        *[F.col(c).cast(MONEY).alias(c) for c in ("booked_value", "unit_cost", "last_cost")],
        *[parse_day(F.btrim(c)).alias(c) for c in ("last_purchase", "last_receipt", "last_sale")],
        F.col("captured_at"),
    )


def stock_moves(raw: DataFrame, start=None, end=None, until=None, dedupe: bool = True, types=()) -> DataFrame:
    """Movements without re-sent copies (one row per ``move_id``), trimmed, with a parsed day.

    The table promises that rows sharing a ``move_id`` are identical, so one
    shuffle on ``move_id`` removes the copies. With a range (or an ``until``
    day), the raw day filter is applied before that shuffle. Consumers that
    only take latest dates or highest costs give the same result with the
    copies, and pass ``dedupe=False`` to skip the shuffle. Only the listed ``types`` of movement
    are shuffled, if any are listed.
    """
    if types:
        raw = raw.where(code("move_type").isin(*types))
    if start is not None:
        raw = raw.where(raw_day_between("day", start, end))
    elif until is not None:
        # Valid days are eight-digit text, so text order is day order and this bound reaches the scan.
        raw = raw.where(F.col("day") <= F.lit(day_text(until)))
    deduped = raw.dropDuplicates(["move_id"]) if dedupe else raw
    df = deduped.select(
        F.col("move_id"),
        *[code(c).alias(c) for c in ("company", "store", "warehouse", "item", "variant")],
        parse_day("day").alias("day"),
        code("move_type").alias("move_type"),
        F.col("direction").cast("int").alias("direction"),
        F.col("qty").cast(QTY).alias("qty"),
        F.col("unit_cost").cast(MONEY).alias("unit_cost"),
        F.col("cost").cast(MONEY).alias("cost"),
    )
    return df.where(F.col("day").isNotNull()) if start is not None else df


def item_master(raw: DataFrame) -> DataFrame:
    """Item rows with trimmed codes and names cleaned of surrounding white space."""
    return raw.select(
        *[code(c).alias(c) for c in ("item", "variant", "category", "line1", "line2", "line3", "criterion",
                                      "stock_unit", "purchase_unit")],
        clean_name("name").alias("name"),
        F.col("avg_cost").cast(MONEY).alias("avg_cost"),
        F.col("last_cost").cast(MONEY).alias("last_cost"),
    )


def in_scope(category: str = "", line1: str = "") -> Column:
    """Item rows of one category and level-1 line; an empty one means all."""
    wanted = {"category": category, "line1": line1}
    tests = [F.coalesce(F.col(name) == value, F.lit(False)) for name, value in wanted.items() if value]
    return tests[0] & tests[1] if len(tests) == 2 else tests[0] if tests else F.lit(True)


def store_master(raw: DataFrame) -> DataFrame:
    return raw.select(
        *[code(c).alias(c) for c in ("company", "store", "warehouse")],
        clean_name("store_name").alias("store_name"),
        clean_name("warehouse_name").alias("warehouse_name"),
        F.col("is_retail"),
    )


def product_lines(raw: DataFrame) -> DataFrame:
    return raw.select(
        code("code").alias("code"), code("category").alias("category"),
        F.col("level").cast("int").alias("level"), clean_name("name").alias("name"),
    )


def categories(raw: DataFrame) -> DataFrame:
    return raw.select(code("code").alias("category"), clean_name("name").alias("category_name"))


def _named(c: str) -> Column:
    """A name without surrounding white space; NULL if nothing is left."""
    name = clean_name(c)
    return F.when(name != "", name)


def customers(raw: DataFrame) -> DataFrame:
    return raw.select(code("code").alias("customer"), code("branch").alias("branch"), _named("name").alias("name"))


def criteria(raw: DataFrame) -> DataFrame:
    return raw.select(code("code").alias("criterion"), code("category").alias("category"), _named("name").alias("criterion_name"))


def kit_parts(raw: DataFrame) -> DataFrame:
    return raw.select(
        code("parent").alias("parent"), code("component").alias("component"),
        F.col("qty").cast(QTY).alias("qty"), F.col("factor").cast(QTY).alias("factor"),
    )
