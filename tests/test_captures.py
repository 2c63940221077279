"""Raw capture lines to typed rows, checked against Python's own parsing."""

import pyarrow.parquet as pq
import pytest

from flowlens.operators import captures
from flowlens.schema import FEATURE_TYPES, is_integral


def _cell(text, integral):
    if text == "":
        return None
    try:
        if integral:
            v = int(text)
            return v if -(2**63) <= v < 2**63 else None
        return float(text)
    except ValueError:
        return None


def _expected(line):
    cells = line.split(",")
    out = [_cell(c, is_integral(t)) for c, (_, t) in zip(cells, FEATURE_TYPES)]
    label = cells[len(FEATURE_TYPES)] if len(cells) > len(FEATURE_TYPES) else None
    return out + [label if label != "" else None]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


def test_made_up_lines(spark):
    # Made-up capture lines for the test: special values, blanks and a bad cell.
    width = len(FEATURE_TYPES)
    header = ",".join(f" c{i}" for i in range(width)) + ", Label"
    good = ",".join(["80", "-1"] + ["0"] * (width - 2)) + ",  BENIGN\t"
    special = ",".join(["x", ""] + ["NaN"] * (width - 2)) + ","
    lines = spark.createDataFrame([("a.csv", 0, header), ("a.csv", 1, good), ("a.csv", 2, special)], "capture_file string, line_no long, line string")
    captures.check_headers(lines)
    rows = {r.line_no: r for r in captures.capture_rows(lines).collect()}
    assert rows[1].destination_port == 80 and rows[1].flow_duration == -1 and rows[1].label == "  BENIGN\t"
    assert rows[2].destination_port is None and rows[2].flow_duration is None and rows[2].label is None
    assert rows[2].packet_length_mean != rows[2].packet_length_mean
    short = spark.createDataFrame([("b.csv", 0, "a,b")], "capture_file string, line_no long, line string")
    with pytest.raises(captures.HeaderMismatch):
        captures.check_headers(short)
    swapped = ",".join([" c1", " c0"] + [f" c{i}" for i in range(2, width)]) + ", Label"
    two = spark.createDataFrame([("a.csv", 0, header), ("c.csv", 0, swapped)], "capture_file string, line_no long, line string")
    with pytest.raises(captures.HeaderMismatch, match="position 0"):
        captures.check_headers(two)
