"""Readers and writers: CSV, JSON, text folders, catalog tables, views and typed binding.

The files and rows written here are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewell.operators.keyed import bernoulli_sample
from tidewell.operators.typed import typed_rows
from tidewell.plans.page_views import before_download
from tidewell.session import unique_name
from tidewell.sources.catalog import ensure_table, save_bucketed, save_table, sql_view
from tidewell.sources.files import csv_scan, json_scan, text_dir_scan

PERSON = StructType([StructField("name", StringType()), StructField("age", LongType())])


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_scan_keeps_every_column_as_text(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{d}/p.csv", 'name,age\n"Okk, Sten",2\nAda,n/a\n')
    df = csv_scan(spark, f"{d}/p.csv", escape='"')
    assert [f.dataType for f in df.schema.fields] == [StringType(), StringType()]
    assert sorted(tuple(r) for r in df.collect()) == [("Ada", "n/a"), ("Okk, Sten", "2")]


def test_json_scan_infers_and_typed_rows_bind(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{d}/p.json", '{"name":"Ada","age":36,"city":"x"}\n{"name":"张三"}\n')
    df, schema = json_scan(spark, f"{d}/p.json")
    assert {f.name for f in schema.fields} == {"name", "age", "city"}
    people = typed_rows(df, PERSON)
    assert people.columns == ["name", "age"] and people.count() == 2
    with pytest.raises(ValueError):
        typed_rows(df.drop("age"), PERSON)
    with pytest.raises(AnalysisException):
        typed_rows(df.withColumn("age", F.lit("x")), PERSON)


def test_text_dir_scan_reads_matching_files_only(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = f"{d}/inbox/2026-03-02"
    _write(f"{day}/a_test.txt", "x\r\n\r\ny\r\n")
    for name in ("other.txt", "TEST.txt", "_test.txt", ".test", "sub/test2.txt"):
        _write(f"{day}/{name}", "no\n")
    flat = text_dir_scan(spark, d, "inbox/*", "test")
    assert sorted((r.path, r.line) for r in flat.collect()) == [
        ("inbox/2026-03-02/a_test.txt", ""), ("inbox/2026-03-02/a_test.txt", "x"), ("inbox/2026-03-02/a_test.txt", "y"),
    ]
    deep = text_dir_scan(spark, d, "inbox/*", "test", recursive=True)
    assert "inbox/2026-03-02/sub/test2.txt" in {r.path for r in deep.collect()}


def test_catalog_tables_refuse_overwrites_and_views_replace(spark):
    name = unique_name("people")
    first = spark.createDataFrame([("a", 1)], "name string, age long")
    assert ensure_table(spark, name, first, sort_by=["name"])
    assert not ensure_table(spark, name, spark.createDataFrame([("b", 2)], "name string, age long"))
    assert [tuple(r) for r in spark.table(name).collect()] == [("a", 1)]
    saved = unique_name("saved")
    save_table(first, saved)
    with pytest.raises(AnalysisException):
        save_table(first, saved)
    sql_view(spark, "SELECT 1", people_v=first)
    out = sql_view(spark, "SELECT count(*) AS n FROM people_v", people_v=first.union(first))
    assert out.first().n == 2


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_bucketed_tables_are_grouped_and_joined_where_they_lie(spark):
    name = unique_name("bucketed")
    views = spark.range(2000).selectExpr(
        "id % 97 AS visitor_id", "timestamp_seconds(id) AS server_time", "IF(id % 11 = 0, 'download', 'view') AS action"
    )
    save_bucketed(views, name, "visitor_id", 8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = before_download(spark.table(name))
        rows = sorted(map(tuple, found.collect()))
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
        assert rows == sorted(map(tuple, before_download(views).collect())) and len(rows) == 97
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bernoulli_sample_modes(spark):
    df = spark.range(5000).withColumnRenamed("id", "seq")
    hashed = bernoulli_sample(df, 0.1, 42, id_col="seq")
    assert hashed.count() == bernoulli_sample(df.repartition(3), 0.1, 42, id_col="seq").count()
    assert 300 < bernoulli_sample(df, 0.1, 7).count() < 700
