"""Files, partition landing, catalog registration and the refresh's restart rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from placetier import schemas
from placetier.plans import refresh
from placetier.plans.refresh import RefreshInputs
from placetier.sources import files, tables


def test_csv_round_trip_awkward_values(spark, scratch):
    # Made-up rows with commas, quotes, newlines, blanks and non-ASCII text.
    rows = [
        ("p1", 'Name, "quoted"', "", None, 4.5, 3, dt.date(2024, 1, 2)),
        ("p2", "line\nbreak", "  padded  ", "Café Ørn", None, None, None),
        ("p3", "\ttab", "02134", "x", 1.0e-7, 0, dt.date(2025, 12, 31)),
    ]
    schema = schemas.columns(
        "id string, name string, code string, city string, rating double, n bigint, day date"
    )
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/one.csv"
    files.export_single_csv(df, path)
    assert os.path.isfile(path)
    back = files.read_csv(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_replaces_file_and_keeps_one_file(spark, scratch):
    path = f"{scratch}/exports/d/map.csv"
    a = spark.createDataFrame([("a",)], "x string")
    b = spark.createDataFrame([("b",), ("c",)], "x string")
    files.export_single_csv(a, path)
    files.export_single_csv(b, path)
    assert [f for f in os.listdir(f"{scratch}/exports/d") if not f.startswith((".", "_"))] == ["map.csv"]
    assert sorted(r.x for r in files.read_csv(spark, path, b.schema).collect()) == ["b", "c"]


def test_empty_ratings_file_has_header(spark, scratch):
    empty = spark.createDataFrame([], schemas.RATINGS_FILE)
    path = f"{scratch}/ratings.csv"
    back = refresh.write_ratings_file(empty, path)
    assert back.count() == 0
    assert open(path).read().strip() == ",".join(schemas.RATINGS_FILE_COLUMNS)


def _inputs(spark, tables_dir):
    return RefreshInputs(
        providers=tables.providers(spark, tables_dir),
        search_responses=tables.search_responses(spark, tables_dir),
        locations=tables.locations(spark, tables_dir),
        providers_path=f"{tables_dir}/providers.parquet",
    )


def _file_state(root):
    """Visible folders with their number of data files, and named files with their bytes."""
    out = {}
    for dirpath, dirnames, filenames in os.walk(root):
        dirnames[:] = [d for d in dirnames if not d.startswith("_")]
        visible = [f for f in filenames if not f.startswith((".", "_"))]
        parts = sum(1 for f in visible if f.startswith("part-"))
        if parts:
            out[os.path.relpath(dirpath, root)] = parts
        for f in visible:
            if not f.startswith("part-"):
                out[os.path.relpath(os.path.join(dirpath, f), root)] = open(os.path.join(dirpath, f), "rb").read()
    return out


def test_invalid_coordinate_run_fails(spark, odd_dir, scratch):
    locations = tables.locations(spark, odd_dir)
    bad = (
        locations.where((F.col("lat") > 90) | (F.col("lat") < -90) | (F.col("lon") > 180) | (F.col("lon") < -180))
        .select("run_date").distinct().orderBy("run_date").first()
    )
    assert bad is not None
    from placetier.operators import directory

    with pytest.raises(Exception, match="invalid coordinate"):
        directory.provider_map(
            tables.providers(spark, odd_dir), tables.ratings(spark, odd_dir), locations, bad.run_date
        ).collect()


def test_scan_csv_by_header(spark, scratch):
    # Made-up list rows; the file has shuffled columns and an extra one.
    path = f"{scratch}/list.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('phone,extra,display_name,provider_id,category,website\n')
        f.write('555,x,"Ash, ""Old"" Mill",p1,Fitness,\n')
        f.write(',y,"Line\nTwo",p2,"",https://b.example\n')
    got = files.scan_csv_by_header(spark, path, schemas.PROVIDER_LIST_COLUMNS).orderBy("provider_id").collect()
    assert [tuple(r) for r in got] == [
        ("p1", 'Ash, "Old" Mill', "Fitness", None, "555", None),
        ("p2", "Line\nTwo", None, "https://b.example", None, None),
    ]


def test_export_round_trip_is_exact(spark, sf0001, scratch):
    from placetier.plans import directory as directory_jobs

    map_rows = directory_jobs.run_provider_map(spark, sf0001)
    path = files.export_single_csv(map_rows, f"{scratch}/exports/provider_map.csv")
    back = refresh.read_export(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in map_rows.schema]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, map_rows.collect()), key=repr)


def test_replaced_versions_are_kept(spark, scratch):
    target = f"{scratch}/tables/t"
    files.write_parquet_replacing(spark.createDataFrame([("a",)], "x string"), target)
    files.write_parquet_replacing(spark.createDataFrame([("b",)], "x string"), target)
    assert [r.x for r in spark.read.parquet(target).collect()] == ["b"]
    kept = [d for d in os.listdir(f"{scratch}/tables/_replaced") if d.startswith("t-")]
    assert len(kept) == 1
    assert [r.x for r in spark.read.parquet(f"{scratch}/tables/_replaced/{kept[0]}").collect()] == ["a"]
    path = f"{scratch}/exports/map.csv"
    files.export_single_csv(spark.createDataFrame([("old",)], "x string"), path)
    files.export_single_csv(spark.createDataFrame([("new",)], "x string"), path)
    old = [f for f in os.listdir(f"{scratch}/exports/_replaced") if f.startswith("map.csv-")]
    assert len(old) == 1 and "old" in open(f"{scratch}/exports/_replaced/{old[0]}").read()


def _location(provider_id, source, run_date="2024-01-02"):
    row = {"provider_id": provider_id, "source": source, "run_date": run_date}
    return tuple(row.get(f.name) for f in schemas.LOCATIONS.fields)


def test_failed_swap_leaves_the_old_table(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/table")
    with pytest.raises(Exception):
        files.replace_folder(spark, f"{scratch}/never-written", f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").count() == 3
