"""JDBC range reads against an in-memory Derby database (in-process, no server)."""

from __future__ import annotations

import uuid

import pytest

from shelfwise.sources.jdbc import append_jdbc, read_range, union_companies


@pytest.fixture()
def derby(spark):
    url = f"jdbc:derby:memory:pos{uuid.uuid4().hex[:8]};create=true"
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName("org.apache.derby.iapi.jdbc.AutoloadedDriver")
    conn = jvm.java.sql.DriverManager.getConnection(url)
    st = conn.createStatement()
    st.execute("CREATE TABLE lines (day VARCHAR(8), item VARCHAR(8), qty DECIMAL(18,4))")
    for day, item, qty in [("20260101", "a", 1), ("20260102", "b", 2), ("20260102", "c", 3), ("20260105", "d", 4),
                           ("00000000", "e", 5)]:
        st.execute(f"INSERT INTO lines VALUES ('{day}', '{item}', {qty})")
    conn.close()
    return url.replace(";create=true", "")


def test_read_range_one_partition_per_day(spark, derby):
    df = read_range(spark, derby, "lines", "day", "2026-01-01", "2026-01-03")
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r.ITEM for r in df.collect()) == ["a", "b", "c"]


def test_union_companies_labels_rows_and_rejects_unknown(spark, derby):
    one = read_range(spark, derby, "lines", "day", "2026-01-05", "2026-01-05")
    both = union_companies({"E1": one, "E2": one})
    assert sorted(r.company for r in both.collect()) == ["E1", "E2"]
    with pytest.raises(ValueError):
        union_companies({"E1": one}, ["E9"])


def test_append(spark, derby):
    rows = spark.createDataFrame([("20260106", "f", 6)], "DAY string, ITEM string, QTY int")
    append_jdbc(rows, derby, "lines")
    assert read_range(spark, derby, "lines", "day", "2026-01-06", "2026-01-06").count() == 1
