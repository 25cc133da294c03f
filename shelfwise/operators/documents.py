"""Document-type classification by description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import code, fold

# Classes in the order they are tested; the first phrase found in the folded
# description wins.
DOC_CLASS_RULES = (
    ("credit_note", ("NOTA CREDITO", "NOTA DE CREDITO")),
    ("debit_note", ("NOTA DEBITO", "NOTA DE DEBITO")),
    ("return", ("DEVOLUCION",)),
    ("invoice", ("FACTURA",)),
)
OTHER = "other"


def doc_class(description) -> F.Column:
    """Class of a document description; accents, case and repeated spaces do not matter; NULL is other."""
    folded = fold(description)
    expr = None
    for cls, phrases in DOC_CLASS_RULES:
        test = None
        for p in phrases:
            t = folded.contains(p)
            test = t if test is None else (test | t)
        expr = F.when(test, F.lit(cls)) if expr is None else expr.when(test, F.lit(cls))
    return F.coalesce(expr.otherwise(F.lit(OTHER)), F.lit(OTHER))


def classify_documents(doc_types: DataFrame) -> DataFrame:
    """One row per document type code (kept as given) with its class."""
    return doc_types.select("code", "description", doc_class(F.col("description")).alias("doc_class"))


def doc_class_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("doc_class").agg(F.count(F.lit(1)).alias("n"))


def unclassified_documents(pos_raw: DataFrame, doc_types: DataFrame) -> DataFrame:
    """POS line counts per document type that is unknown or classed as other, largest first.

    Lines are counted per type first, so only one row per type meets the
    document types table.
    """
    counts = pos_raw.groupBy(code("doc_type").alias("doc_type")).agg(F.count(F.lit(1)).alias("n"))
    classes = classify_documents(doc_types).select(code("code").alias("_code"), "doc_class")
    joined = counts.join(classes, counts["doc_type"] == classes["_code"], "left")
    return (joined.where(F.col("doc_class").isNull() | (F.col("doc_class") == OTHER))
            .select("doc_type", "n")
            .orderBy(F.col("n").desc(), F.col("doc_type").asc_nulls_first()))
