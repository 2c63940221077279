"""Headed CSV files read one by one, renamed, tagged and aligned by name."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from flowlens.operators.captures import capture_schema_ddl
from flowlens.sources.csv import scan_csv, union_sources


@pytest.fixture()
def capture_files(odd, scratch):
    lines = pq.read_table(f"{odd}/capture_lines.parquet").to_pylist()
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["capture_file"], r["line_no"])):
        by_file.setdefault(r["capture_file"], []).append(r["line"])
    paths = []
    for name, rows in sorted(by_file.items()):
        path = os.path.join(scratch, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
        paths.append(path)
    return paths, by_file


def test_explicit_schema_reads_each_file_once(spark, capture_files):
    paths, by_file = capture_files
    schema = T._parse_datatype_string(capture_schema_ddl())
    df = scan_csv(spark, paths, schema=schema)
    assert df.columns == schema.fieldNames() + ["capture_file"]
    assert df.count() == sum(len(v) - 1 for v in by_file.values())


def test_union_rejects_a_missing_column(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2,)], "n int")
    assert union_sources([a, a]).count() == 2
    with pytest.raises(Exception):
        union_sources([a, b]).collect()


def test_tag_source_from_file_metadata(spark, capture_files):
    from flowlens.sources.csv import tag_source

    paths, by_file = capture_files
    df = tag_source(spark.read.option("header", True).csv(paths[:2]))
    got = {r.capture_file for r in df.select("capture_file").distinct().collect()}
    assert got == {os.path.basename(p) for p in paths[:2]}


def test_columns_match_the_schema_by_name(spark, scratch):
    texts = {"xy.csv": "x, y\n1,2\n", "yx.csv": "Y,x\n4,3\n", "other.csv": "a,b\n5,6\n", "swapped.csv": "b,a\n8,7\n"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    schema = T._parse_datatype_string("x int, y int")
    rows = scan_csv(spark, [f"{scratch}/{n}" for n in ("yx.csv", "xy.csv", "other.csv")], schema).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 2, "xy.csv"), (3, 4, "yx.csv"), (5, 6, "other.csv")]
    with pytest.raises(ValueError, match="swapped.csv"):
        scan_csv(spark, [f"{scratch}/other.csv", f"{scratch}/swapped.csv"], schema)
