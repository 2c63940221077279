"""Label spelling, rate repair, header names and the cleaned table."""

import math

import pytest

from flowlens.operators import clean
from flowlens.sources.csv import clean_column_names, dedupe_headers


def _labels(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "flow_id long, label string")


def test_normalize_label_cases(spark):
    # Made-up label spellings for the test, as capture tools mangle them.
    raw = ["Web Attack � XSS", "Web Attack – XSS", "  BENIGN\t", "DoS   Hulk", "BENIGN ", "   ", "", None, "a\x0bb", "benign"]
    got = [r.label for r in clean.normalize_labels(_labels(spark, raw)).orderBy("flow_id").collect()]
    assert got == ["Web Attack - XSS", "Web Attack - XSS", "BENIGN", "DoS Hulk", "BENIGN -", "", "", None, "a b", "benign"]


def test_repair_rates_makes_every_rate_finite(spark):
    inf = float("inf")
    df = spark.createDataFrame(
        [(1, inf, -inf), (2, float("nan"), None), (3, 1.5, -2.0), (4, 0.0, 7.0)],
        "flow_id long, flow_bytes_per_s double, flow_packets_per_s double",
    )
    got = {r.flow_id: (r.flow_bytes_per_s, r.flow_packets_per_s) for r in clean.repair_rates(df).collect()}
    assert got == {1: (0.0, 0.0), 2: (0.0, 0.0), 3: (1.5, -2.0), 4: (0.0, 7.0)}


def test_null_infinite_then_fill_matches_repair(spark):
    inf = float("inf")
    df = spark.createDataFrame([(1, inf), (2, float("nan")), (3, 2.5)], "flow_id long, flow_bytes_per_s double")
    stepwise = clean.fill_missing(clean.null_infinite(df, ["flow_bytes_per_s"]), ["flow_bytes_per_s"])
    assert sorted(r[1] for r in stepwise.collect()) == [0.0, 0.0, 2.5]
    alone = clean.fill_missing(df, ["flow_bytes_per_s"]).orderBy("flow_id").collect()
    assert [r[1] for r in alone] == [inf, 0.0, 2.5]


def test_drop_unlabeled_keeps_blank_labels(spark):
    df = _labels(spark, ["", "  ", None, "BENIGN"])
    assert sorted(r.label for r in clean.drop_unlabeled(df).collect()) == ["", "  ", "BENIGN"]


def test_dedupe_headers_rules():
    assert dedupe_headers(["y ", "y"]) == ["y ", "y"]
    assert clean_column_names(["y ", "y"]) == ["y", "y_2"]
    assert clean_column_names(["a", "a", "a_2"]) == ["a", "a_2", "a_2_2"]
    assert clean_column_names(["Label", "label"]) == ["Label", "label_2"]


def _expected_header_names(raw):
    positioned = [f"{n}{i}" if raw.count(n) > 1 else n for i, n in enumerate(raw)]
    trimmed = [n.strip(" \t\n\x0b\f\r") for n in positioned]
    used, out = [], []
    for n in trimmed:
        name = n
        if name.lower() in used:
            k = 2
            while f"{n}_{k}".lower() in used:
                k += 1
            name = f"{n}_{k}"
        used.append(name.lower())
        out.append(name)
    return out


def test_header_names_odd_cases(spark):
    # Made-up headers for the test: exact repeats, case repeats and padding.
    lines = spark.createDataFrame(
        [("f.csv", 0, " p, h,x, h"), ("g.csv", 0, "a,A,a_2, b,b "), ("g.csv", 1, "1,2,3,4,5")],
        "capture_file string, line_no long, line string",
    )
    got = {}
    for r in clean.header_names(lines).collect():
        got.setdefault(r.capture_file, []).append((r.position, r.column_name))
    assert [n for _, n in sorted(got["f.csv"])] == ["p", "h1", "x", "h3"]
    assert [n for _, n in sorted(got["g.csv"])] == ["a", "A_2", "a_2_2", "b", "b_2"]


def test_shared_folder_comes_from_the_session(spark):
    from flowlens.session import CHECKPOINT_CONF, run_dir, shared_dir

    folder = shared_dir(spark)
    assert folder == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    assert spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(folder + "/job-")
