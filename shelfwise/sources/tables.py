"""Readers for the source and stored tables, one Parquet dataset per table.

Each table lives at ``<root>/<name>.parquet``. Readers return the raw
DataFrame; cleaning is in :mod:`shelfwise.sources.clean` so that filters on
raw columns can still be pushed to the scan before any expression is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "pos_lines",
    "stock_snapshots",
    "stock_moves",
    "item_master",
    "store_master",
    "product_lines",
    "kit_parts",
    "doc_types",
)
STORED_TABLES = ("rotation_facts", "load_ledger")
MONITOR_TABLES = ("unit_dumps", "job_rules")


# Declared layouts of the input tables. Reading with a declared schema skips
# footer inference when a table is opened (a cost that grows with the number
# of files on a cluster) and fixes the types the cleaning rules expect. The
# stored tables (rotation facts, load ledger) keep the schema of their files,
# since schema evolution works from the columns they actually have.
INPUT_SCHEMAS = {
    "pos_lines": (
        "line_id BIGINT, company STRING, day STRING, time STRING, store STRING, warehouse STRING, till STRING, "
        "item STRING, variant STRING, unit STRING, doc_type STRING, doc_no STRING, invoice_no STRING, "
        "accum_doc STRING, seller STRING, seller_name STRING, customer STRING, branch STRING, "
        "qty DECIMAL(18,4), price DECIMAL(18,4), discount DECIMAL(18,4), gross DECIMAL(18,4), "
        "net DECIMAL(18,4), tax DECIMAL(18,4), excise DECIMAL(18,4), cost DECIMAL(18,4), loaded_at TIMESTAMP"
    ),
    "stock_snapshots": (
        "snapshot_id BIGINT, company STRING, store STRING, warehouse STRING, item STRING, variant STRING, "
        "month STRING, available DECIMAL(18,4), on_hand DECIMAL(18,4), booked_value DECIMAL(18,4), "
        "unit_cost DECIMAL(18,4), last_cost DECIMAL(18,4), last_purchase STRING, last_receipt STRING, "
        "last_sale STRING, captured_at TIMESTAMP"
    ),
    "stock_moves": (
        "move_id BIGINT, company STRING, store STRING, warehouse STRING, item STRING, variant STRING, "
        "day STRING, move_type STRING, direction INT, qty DECIMAL(18,4), unit_cost DECIMAL(18,4), "
        "cost DECIMAL(18,4)"
    ),
    "item_master": (
        "item STRING, variant STRING, name STRING, category STRING, line1 STRING, line2 STRING, line3 STRING, "
        "criterion STRING, stock_unit STRING, purchase_unit STRING, avg_cost DECIMAL(18,4), "
        "last_cost DECIMAL(18,4)"
    ),
    "store_master": (
        "company STRING, store STRING, warehouse STRING, store_name STRING, warehouse_name STRING, "
        "is_retail BOOLEAN"
    ),
    "product_lines": "code STRING, category STRING, level INT, name STRING",
    "kit_parts": "parent STRING, component STRING, qty DECIMAL(18,4), factor DECIMAL(18,4)",
    "doc_types": "code STRING, description STRING, module STRING",
    "unit_dumps": "dump_id BIGINT, server STRING, observed_at TIMESTAMP, text STRING",
    "job_rules": (
        "job_id STRING, name STRING, server STRING, company STRING, schedule STRING, unit STRING, "
        "freshness STRUCT<warn_minutes: STRING, critical_minutes: STRING>, dataset STRING"
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy access to the tables of one folder."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def pos_lines(self) -> DataFrame:
        return self.read("pos_lines")

    @property
    def stock_snapshots(self) -> DataFrame:
        return self.read("stock_snapshots")

    @property
    def stock_moves(self) -> DataFrame:
        return self.read("stock_moves")

    @property
    def item_master(self) -> DataFrame:
        return self.read("item_master")

    @property
    def store_master(self) -> DataFrame:
        return self.read("store_master")

    @property
    def product_lines(self) -> DataFrame:
        return self.read("product_lines")

    @property
    def kit_parts(self) -> DataFrame:
        return self.read("kit_parts")

    @property
    def doc_types(self) -> DataFrame:
        return self.read("doc_types")

    @property
    def rotation_facts(self) -> DataFrame:
        return self.read("rotation_facts")

    @property
    def load_ledger(self) -> DataFrame:
        return self.read("load_ledger")

    @property
    def unit_dumps(self) -> DataFrame:
        return self.read("unit_dumps")

    @property
    def job_rules(self) -> DataFrame:
        return self.read("job_rules")
