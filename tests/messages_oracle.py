"""Plain-Python readings of delivered messages, used as independent checks."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq

from flowlens.schema import FEATURE_TYPES, is_integral

INTS = {name for name, t in FEATURE_TYPES if is_integral(t)} | {"flow_id"}
DOUBLES = {name for name, t in FEATURE_TYPES if not is_integral(t)}
STRINGS = {"capture_file", "label"}
FIELDS = ["flow_id", "capture_file", *[n for n, _ in FEATURE_TYPES], "label"]
INT32 = {name for name, t in FEATURE_TYPES if t.simpleString() == "int"}


def messages(tables_dir: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, "flow_messages.parquet")).to_pylist()


def text_of(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def parsed(value: bytes | None):
    text = text_of(value)
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def field(obj: dict | None, name: str):
    if obj is None or name not in obj:
        return None
    v = obj[name]
    if name in STRINGS:
        return v if isinstance(v, str) else None
    if name in INTS:
        if not _is_int(v):
            return None
        limit = 2**31 if name in INT32 else 2**63
        return v if -limit <= v < limit else None
    if name in DOUBLES:
        if _is_int(v) or isinstance(v, float):
            return float(v)
        return None
    return v


def decoded(value: bytes | None) -> tuple:
    obj = parsed(value)
    return tuple(field(obj, n) for n in FIELDS)


def reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "malformed_json"
    if not isinstance(obj.get("label"), str):
        return "missing_label"
    for name in ("flow_id", *[n for n, _ in FEATURE_TYPES]):
        v = obj.get(name)
        if v is not None and not (_is_int(v) or isinstance(v, float)):
            return "bad_type"
    cf = obj.get("capture_file")
    if cf is not None and not isinstance(cf, str):
        return "bad_type"
    return None


def envelope(value: bytes | None):
    obj = parsed(value)
    if obj is None:
        return None, None, None
    idx = obj.get("_dataset_row_index")
    ts = obj.get("_ingest_ts")
    fid = obj.get("flow_id")
    idx = idx if _is_int(idx) else None
    ts = float(ts) if (_is_int(ts) or isinstance(ts, float)) else None
    fid = fid if _is_int(fid) else None
    return idx, ts, fid


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
