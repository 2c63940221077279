"""Decoding, validation, de-duplication and coverage of delivered messages,
checked against plain-Python readings of the same bytes; and the replay side:
positions, chunks and encoding."""

import json
import math

import pytest

from flowlens.operators import messages as msg
from tests import messages_oracle as oracle


@pytest.fixture(scope="module")
def raw(odd):
    return oracle.messages(odd)


def _key(r):
    return (r["topic_partition"], r["message_offset"])


def test_quarantine_on_made_up_messages(spark):
    # Made-up message bytes for the test, one per reason.
    rows = [
        (0, None),
        (1, b'{"label": "x\xff"}'),
        (2, b'{"label": "BENIGN"'),
        (3, b'[{"label": "BENIGN"}]'),
        (4, b'{"Label": "BENIGN"}'),
        (5, b'{"label": 7}'),
        (6, b'{"label": "BENIGN", "destination_port": "eighty"}'),
        (7, b'{"label": "BENIGN", "capture_file": 3}'),
        (8, b'{"label": "BENIGN", "flow_id": null, "extra": {"deep": [1]}}'),
    ]
    df = spark.createDataFrame([(0, off, bytearray(v) if v is not None else None) for off, v in rows], "topic_partition int, message_offset long, value binary")
    got = [r.reason for r in msg.classify_messages(df).orderBy("message_offset").collect()]
    assert got == ["null_value", "invalid_utf8", "malformed_json", "malformed_json", "missing_label", "missing_label", "bad_type", "bad_type", None]
    assert got == [oracle.reason(v) for _, v in rows]


def test_only_whole_json_objects_are_read(spark):
    # Made-up message texts for the test: the first three are objects, the rest are not.
    body = '"label": "BENIGN", "flow_id": 5, "_dataset_row_index": 1'
    good = ["{%s}" % body, " {%s} \n" % body, '{%s, "extra": 1, "extra": 2}' % body]
    bad = ["{%s}%s" % (body, tail) for tail in (" tail", "]", "}", ",", "{}", "]}", "}]")]
    bad += ["{%s, 'extra': 1}" % body, '{%s, "extra": NaN}' % body, "{%s" % body, "[{%s}]" % body, "7", ""]
    rows = [(0, n, bytearray(t.encode())) for n, t in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "topic_partition int, message_offset long, value binary")
    want = [True] * len(good) + [False] * len(bad)
    assert [r.flow_id == 5 for r in msg.decode_messages(df).orderBy("message_offset").collect()] == want
    assert [r.flow_id == 5 for r in msg.envelope(df).orderBy("message_offset").collect()] == want
    reasons = [r.reason for r in msg.classify_messages(df).orderBy("message_offset").collect()]
    assert reasons == [None if ok else "malformed_json" for ok in want]


def _runs(positions):
    counts = {}
    for p in positions:
        counts[p] = counts.get(p, 0) + 1
    if not counts:
        return []
    out = []
    lo, hi = min(counts), max(counts)
    start, cur = lo, counts.get(lo, 0)
    for p in range(lo + 1, hi + 1):
        c = counts.get(p, 0)
        if c != cur:
            out.append((start, p - 1, cur))
            start, cur = p, c
    out.append((start, hi, cur))
    return out


def test_coverage_runs_across_small_blocks(spark):
    # Made-up positions for the test, with runs crossing block edges and gaps.
    positions = [0, 1, 2, 2, 3, 5, 6, 6, 7, 8, 9, 12, 13, 14, 15, 15, 15, 16]
    rows = [(0, i, bytearray(json.dumps({"_dataset_row_index": p}).encode())) for i, p in enumerate(positions)]
    df = spark.createDataFrame(rows, "topic_partition int, message_offset long, value binary")
    for block in (1, 2, 3, 4, 100):
        got = sorted(tuple(r) for r in msg.coverage_runs(df, block_rows=block).collect())
        assert got == _runs(positions), block


def test_publish_summary_of_sent_positions(spark):
    sent = spark.createDataFrame([(i,) for i in range(40, 55)], "_dataset_row_index long")
    r = msg.publish_summary(sent, skip=40).first()
    assert (r.messages_sent, r.first_index, r.last_index, r.next_skip) == (15, 40, 54, 55)
    none = msg.publish_summary(sent.limit(0), skip=99).first()
    assert (none.messages_sent, none.first_index, none.last_index, none.next_skip) == (0, None, None, 99)


def test_words_under_number_keys_decode_to_null(spark):
    # Made-up message bytes for the test: words and specials under numeric keys.
    values = [
        b'{"flow_id": 1, "packet_length_mean": "NaN", "flow_bytes_per_s": "Infinity", "destination_port": "eighty", "label": "x"}',
        b'{"flow_id": 2, "packet_length_mean": 3, "flow_bytes_per_s": 1.5e3, "destination_port": 80.0, "label": 5}',
    ]
    df = spark.createDataFrame([(0, i, bytearray(v)) for i, v in enumerate(values)], "topic_partition int, message_offset long, value binary")
    rows = {r.flow_id: r for r in msg.decode_messages(df).collect()}
    assert (rows[1].packet_length_mean, rows[1].flow_bytes_per_s, rows[1].destination_port, rows[1].label) == (None, None, None, "x")
    assert (rows[2].packet_length_mean, rows[2].flow_bytes_per_s, rows[2].destination_port, rows[2].label) == (3.0, 1500.0, None, None)
    for v, r in zip(values, sorted(rows.values(), key=lambda r: r.flow_id)):
        assert tuple(r)[2:] == oracle.decoded(v)
