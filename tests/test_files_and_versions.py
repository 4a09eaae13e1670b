"""Files with differing headers, releases of several files, versions of tables, and numbering of large groups."""

import json
import os

import pytest
from pyspark.sql import functions as F

from placetier import schemas
from placetier.operators.ranking import latest_ratings, numbered, rank_by_recency
from placetier.sources import catalog, files, tables

from .helpers import norm_rows


def test_every_file_is_read_by_its_own_header(spark, scratch):
    # Made-up lists: swapped, missing, further, repeated and quoted names; an empty file and a header without rows.
    texts = {
        "run=1/a.csv": 'id,name,city\n1,"Ash, Mill",Ely\n',
        "run=1/b.csv": 'name,"two\nlines",id\n"Line\nTwo",x,2\n',
        "run=2/c.csv": "﻿id,id,name\n3,9,Élan \n",
        "run=2/d.csv": "", "run=3/e.csv": "name,id\n", "run=2/_hidden.csv": "id\n7\n", "run=3/f.csv": "other\nx\n",
    }
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/lists/{name}"), exist_ok=True)
        with open(f"{scratch}/lists/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = files.scan_csv_by_header(spark, f"{scratch}/lists", ["id", "name", "city"], ["run"])
    assert got.columns == ["id", "name", "city", "run"]
    assert set(map(tuple, got.collect())) == {
        ("1", "Ash, Mill", "Ely", "1"), ("2", "Line\nTwo", None, "1"), ("3", "Élan ", None, "2"), (None, None, None, "3")
    }


def test_any_text_comes_back_from_csv(spark, scratch):
    # Made-up values, control characters among them.
    values = ["", None, "\0", "\0\0", "a\0b", "null", '"', '""', "\n", " ", "\\", '\\"', "#x", "\0x", "é,☃"]
    df = spark.createDataFrame([(str(i), v, "end") for i, v in enumerate(values)], "i string, v string, e string")
    files.export_single_csv(df, f"{scratch}/x/values.csv")
    back = files.read_csv(spark, f"{scratch}/x/values.csv", df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: int(r[0])) == [(str(i), v, "end") for i, v in enumerate(values)]


def test_large_tables_become_several_csv_files(spark, scratch):
    target, schema = f"{scratch}/day/ratings.csv", schemas.columns("x bigint, t string")
    rows = spark.range(20000).select(F.col("id").alias("x"), F.lit("a, b").alias("t"))
    files.export_single_csv(rows.limit(3), target)
    sizes = {f"spark.sql.adaptive.{k}": "20000" for k in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        files.write_csv_replacing(rows, target)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(files.list_files(spark, target)) > 1
    assert norm_rows(files.read_csv(spark, target, schema).collect()) == norm_rows(rows.collect())
    files.write_csv_replacing(rows.where("x < 0"), target)
    (only,) = files.list_files(spark, target)
    assert files.read_text(spark, only).strip() == "x,t"
    assert files.read_csv(spark, target, schema).count() == 0


def test_readers_follow_the_manifest(spark, scratch):
    schema = schemas.columns("x bigint, t string")

    def rows(n, text):
        return spark.range(n).select(F.col("id").alias("x"), F.lit(text).alias("t"))

    folder = f"{scratch}/exports"
    files.publish_release(rows(25, "old, one"), folder, max_rows=10)
    manifest = json.loads(open(f"{folder}/manifest.json").read())
    broken = rows(25, "new").withColumn("t", F.when(F.col("x") == 24, F.raise_error(F.lit("broken row"))).otherwise(F.col("t")))
    for df, message in ((broken, "broken row"), (rows(0, "new"), "at least one row")):
        with pytest.raises(Exception, match=message):
            files.publish_release(df, folder, max_rows=10)
        assert json.loads(open(f"{folder}/manifest.json").read()) == manifest
        assert files.read_release(spark, folder, schema).where("t = 'old, one'").count() == 25
    files.publish_release(rows(31, ""), folder, max_rows=10)
    back = files.read_release(spark, folder, schema).collect()
    assert sorted((r.x, r.t) for r in back) == [(i, "") for i in range(31)]
    per_file = [sum(r.file == name for r in back) for name in {r.file for r in back}]
    assert max(per_file) <= 10


def test_a_table_always_has_a_readable_version(spark, scratch, monkeypatch):
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS versions LOCATION '{scratch}/versions'")
    path = f"{scratch}/gold/map"
    catalog.materialize(spark, spark.range(3), "versions.map", path)

    # The job stops once the new version is written, before the table is pointed at it.
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(catalog, "register_parquet_table", stop)
        with pytest.raises(KeyboardInterrupt):
            catalog.materialize(spark, spark.range(5), "versions.map", path)
    assert spark.table("versions.map").count() == 3
    statements = []
    sql = spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or sql(text, *a, **k))
    catalog.materialize(spark, spark.range(5), "versions.map", path)
    assert spark.table("versions.map").count() == 5
    assert not any("DROP TABLE" in s for s in statements)
    assert catalog.materialize(spark, spark.range(2).withColumn("more", F.lit("x")), "versions.map", path).columns == ["id", "more"]


def test_a_hot_id_is_numbered_in_many_ranges(spark):
    hot = F.when(F.col("id") % 10 < 4, "hot").when(F.col("id") % 10 < 9, F.concat(F.lit("p"), F.col("id") % 700))
    df = spark.range(20000).select(hot.alias("k"), (F.col("id") * 7919 % 20011).alias("v"), F.col("id").alias("range"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = numbered(df, "k", [F.col("v")]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    groups = {}
    for r in found:
        groups.setdefault(r.k, []).append((r.rn, r.v))
    assert len(groups["hot"]) == 8000 and len(found) == 20000
    for rows in groups.values():
        assert [v for _, v in sorted(rows)] == sorted(v for _, v in rows)
        assert sorted(n for n, _ in rows) == list(range(1, len(rows) + 1))


def test_the_first_number_is_the_latest_rating(spark, odd_dir):
    ratings = tables.ratings(spark, odd_dir)
    first = rank_by_recency(ratings).where("rn = 1").select(*schemas.RATINGS_LATEST_COLUMNS)
    assert norm_rows(first.collect()) == norm_rows(latest_ratings(ratings).collect())
