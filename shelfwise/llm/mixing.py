"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import WORD, running_total, stored

#: Starting offsets tried for each source, spread evenly over one step.
OFFSETS = 32


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0
) -> DataFrame:
    """Words to take from each source of ``sizes`` (source, source_size), one row per source.

    Sources in code point order (null last) get the weights in turn and split ``share`` times all words
    by weight. No target exceeds ``limit`` times its source's size; what a full source cannot take goes
    to the others by weight. That is one water level: sources fill in order of limit per unit of weight,
    so running sums over the sources find the level without repeated passes.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))).cast("int") + 1)
    rows = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * limit).alias("most"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(F.col("most"), level * F.col("weight")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, **shares: object) -> DataFrame:
    """Add size, source_size, target and copies to every row of ``docs`` (doc_id, text, source, ...).

    A document's size is its number of words (0 for null). Every document of a source is expected
    target / source_size times. Documents are lined up within their source by size class, and a copy is
    emitted whenever the running expectation, shifted by one offset, passes a whole number; so long and
    short documents are taken in proportion. Of a few evenly spread offsets each source uses the one that
    comes nearest its target. Reruns give the same copies. Empty documents have size 0 and may be copied;
    repeated rows are separate rows; an empty table gives no rows. Extra columns are kept;
    one named like an added column gives way to it.
    """
    added = ["size", "source_size", "target", "copies"]
    rows = _copies(_rows(docs), **shares)
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *added)


def repeated_documents(docs: DataFrame, **shares: object) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as mix_sources takes it, with its own columns only."""
    rows = _copies(_rows(docs), **shares).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        F.col("source"),
        F.col("doc_id").alias("id"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("mark"),
    )


def document_shares(docs: DataFrame, **shares: object) -> DataFrame:
    """The mix without the texts: doc_id, size, source_size, target and words taken for every document."""
    rows = docs.select(
        "source",
        F.col("doc_id").alias("id"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("mark"),
    )
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return _copies(rows, **shares).select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def _copies(rows: DataFrame, **shares: object) -> DataFrame:
    """Add source_size, target and copies to rows of source, id, size and mark; the texts are counted once for all sums."""
    narrow = stored(rows.select("source", "id", "size", "mark"), "sizes")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, **shares)
    size_class = F.floor(F.log2(F.col("size") + 1) * 4)
    bucket = size_class * 64 + F.pmod(F.xxhash64("id"), F.lit(64))

    def counted(frame: DataFrame) -> DataFrame:
        ranked = running_total(frame, ["source"], ["size", "id", "mark"], "place", bucket=bucket)
        wanted = targets.withColumnRenamed("source", "of_source")
        joined = ranked.join(wanted, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
        rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        return joined.withColumn("rate", rate)

    def emitted(offset: object) -> object:
        passed = F.floor(F.col("rate") * (F.col("place") + 1) + offset)
        return passed - F.floor(F.col("rate") * F.col("place") + offset)

    offsets = [(i + 0.5) / OFFSETS for i in range(OFFSETS)]
    totals = counted(narrow).groupBy("source").agg(
        F.first("target").alias("goal"),
        *(F.sum(emitted(F.lit(u)) * F.col("size")).alias(f"t{i}") for i, u in enumerate(offsets)),
    )
    tries = F.array(*(F.struct(F.abs(F.col(f"t{i}") - F.col("goal")), F.lit(u).alias("u")) for i, u in enumerate(offsets)))
    best = totals.select(F.col("source").alias("of_source"), F.array_min(tries)["u"].alias("offset"))
    chosen = counted(rows if "row" in rows.columns else narrow).join(best, F.col("source").eqNullSafe(F.col("of_source")))
    return chosen.withColumn("copies", emitted(F.col("offset")).cast("long"))
