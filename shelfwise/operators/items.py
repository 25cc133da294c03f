"""Item dimension operators: variant collapse, hierarchy names and kit cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.costs import MONEY, QTY

ITEM_ATTRS = ("name", "category", "criterion", "line1", "line2", "line3", "stock_unit", "purchase_unit",
              "avg_cost", "last_cost")


def collapse_variants(items: DataFrame) -> DataFrame:
    """One row per item, each attribute the minimum over its variant rows, taken separately.

    Values may therefore come from different variants, which is the rule the
    catalog rotation follows. Empty unit codes count as missing.
    """
    aggs = []
    for a in ITEM_ATTRS:
        c = F.col(a)
        if a in ("stock_unit", "purchase_unit"):
            c = F.when(c != "", c)
        aggs.append(F.min(c).alias(a))
    return items.groupBy("item").agg(*aggs)


def line_names(product_lines: DataFrame, level: int) -> DataFrame:
    """Lowest name of each (code, category) line at one level; codes listed twice collapse."""
    return (
        product_lines.where(F.col("level") == level)
        .groupBy("code", "category")
        .agg(F.min("name").alias("line_name"))
    )


def attach_line_name(df: DataFrame, product_lines: DataFrame, level: int, line_col: str, out: str,
                     category_col: str = "category", how: str = "left") -> DataFrame:
    """Attach the name of ``line_col`` at ``level``, matching on code **and** category."""
    names = line_names(product_lines, level).select(
        F.col("code").alias("_lc"), F.col("category").alias("_lcat"), F.col("line_name").alias(out)
    )
    cond = (F.col(line_col) == F.col("_lc")) & (F.col(category_col) == F.col("_lcat"))
    return df.join(names, cond, how).drop("_lc", "_lcat")


def item_dimension(items: DataFrame, product_lines: DataFrame) -> DataFrame:
    """One row per item: collapsed attributes with level-1 and level-2 line names (NULL when absent)."""
    dim = collapse_variants(items)
    dim = attach_line_name(dim, product_lines, 1, "line1", "line1_name")
    dim = attach_line_name(dim, product_lines, 2, "line2", "line2_name")
    return dim.select("item", "name", "category", "criterion", "line1", "line1_name", "line2", "line2_name",
                      "avg_cost", "last_cost")


def criterion_names(items: DataFrame, criteria: DataFrame) -> DataFrame:
    """Item and the lowest name of its criterion, which is matched on code and category; only items that have one."""
    own = items.groupBy("item").agg(F.min("criterion").alias("criterion"), F.min("category").alias("category"))
    names = criteria.groupBy("criterion", "category").agg(F.min("criterion_name").alias("criterion_name"))
    return own.join(names.where("criterion_name is not null"), ["criterion", "category"]).select("item", "criterion_name")


def join_spread(lines: DataFrame, dimension: DataFrame, keys: list[str], salts: int = 16) -> DataFrame:
    """Inner join of ticket lines with a small table of one row per key, without a hot spot.

    One item can be on a tenth of all lines. Lines are dealt over ``salts`` parts by their id and the small
    table is repeated for each part, so even that item's lines reach many tasks.
    """
    dealt = lines.withColumn("_salt", F.pmod(F.xxhash64("line_id"), F.lit(salts)).cast("int"))
    repeated = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, [*keys, "_salt"]).drop("_salt")


def kit_cost(kits: DataFrame, items: DataFrame) -> DataFrame:
    """Cost per kit: sum of component last cost x quantity x factor (one level).

    A component's last cost is the minimum over its variants; an unknown
    component or NULL cost counts 0, NULL quantity 0 and NULL factor 1.
    Repeated component rows each count.
    """
    comp_cost = items.groupBy("item").agg(F.min("last_cost").alias("_cost"))
    joined = kits.join(comp_cost, kits["component"] == comp_cost["item"], "left")
    # A product of three wide decimals would lose places to fit 38 digits, so whole and fractional factors are summed apart.
    value = (F.coalesce(F.col("_cost"), F.lit(0)).cast(MONEY) * F.coalesce(F.col("qty"), F.lit(0)).cast(QTY)).cast("decimal(26,8)")
    factor = F.coalesce(F.col("factor"), F.lit(1)).cast(QTY)
    whole = F.when(factor < 0, F.ceil(factor)).otherwise(F.floor(factor))
    sums = joined.groupBy("parent").agg(F.sum(value * whole.cast("decimal(11,0)")).cast("decimal(36,8)").alias("_whole"),
                                        F.sum(value * (factor - whole).cast("decimal(5,4)")).cast("decimal(36,8)").alias("_part"))
    return sums.select("parent", (F.col("_whole") + F.col("_part")).cast("decimal(38,8)").alias("cost"))
