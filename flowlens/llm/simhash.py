"""Near-duplicate groups by SimHash, joined through a binary trie.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form groups.

The search for links cuts the 64 bits into one block more than the allowed
distance.  Two fingerprints within the distance agree on a whole block, so each
fingerprint goes to one trie per block, rooted at that block's value.  Inside a
trie the join walks pairs of nodes together: it starts with the root against
itself, splits both nodes on the next bit, adds one to the pair's error count
where the two halves differ, and drops pairs over the distance.  Copies share
one fingerprint and enter the tries once.  Roots that hold many fingerprints are
dealt out as pairs of slices, so no task holds more than two slices of one root.

A trie task reports a spanning forest of the links it found, never all pairs;
``components`` merges the forests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import keyed_by, stored
from flowlens.llm.components import components

BITS = 64
#: Fingerprints of one trie root that a task takes at once.
SLICE = 200_000
#: Node pairs that the walk expands at once.
FRONTIER = 1_000_000
#: Shingle hashes counted at once, which bounds memory on very long texts.
HASHES = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A bit is set if over half of the shingles' XXH64 hashes (seed 42) have it set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, HASHES):
        part = spans[at : at + HASHES]
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in part), dtype="<u8", count=len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fp): each text's fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fp long")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of a[i] and b[i] in ``label``, which maps each item to its set's smallest item."""
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up


def trie_links(group: np.ndarray, fp: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the index of one it is linked to, directly or not; its own index if none.

    ``group`` holds each fingerprint's trie; only fingerprints of one trie are compared.
    Both arrays must be sorted by group, then fingerprint; groups hold no value twice.
    """
    n = len(fp)
    label = np.arange(n)
    edge = np.flatnonzero(np.diff(group)) + 1
    lo = np.concatenate(([0], edge))
    hi = np.concatenate((edge, [n]))
    wide = hi - lo > 1
    lo, hi = lo[wide], hi[wide]
    # Each entry: two nodes as ranges of the sorted fingerprints, the next bit, the errors so far.
    todo = [(lo, hi, lo, hi, 0, np.zeros(len(lo), dtype=np.int8))] if len(lo) else []
    ones_before: dict[int, np.ndarray] = {}
    while todo:
        alo, ahi, blo, bhi, bit, errors = todo.pop()
        if len(alo) > FRONTIER:
            half = len(alo) // 2
            todo.append((alo[half:], ahi[half:], blo[half:], bhi[half:], bit, errors[half:]))
            todo.append((alo[:half], ahi[:half], blo[:half], bhi[:half], bit, errors[:half]))
            continue
        # Pairs of leaves need no further walk: compare them whole.
        leaf = (ahi - alo == 1) & (bhi - blo == 1)
        if leaf.any():
            a, b = alo[leaf], blo[leaf]
            near = (a != b) & (np.bitwise_count(fp[a] ^ fp[b]) <= distance)
            _merge(label, a[near], b[near])
            alo, ahi, blo, bhi, errors = alo[~leaf], ahi[~leaf], blo[~leaf], bhi[~leaf], errors[~leaf]
        if not len(alo) or bit == BITS:
            continue
        if bit not in ones_before:
            ones = (fp >> np.uint64(BITS - 1 - bit)) & np.uint64(1)
            ones_before[bit] = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
        count = ones_before[bit]
        amid, bmid = ahi - (count[ahi] - count[alo]), bhi - (count[bhi] - count[blo])
        same = alo == blo
        parts = [
            (alo, amid, blo, bmid, errors, True),
            (amid, ahi, bmid, bhi, errors, True),
            (alo, amid, bmid, bhi, errors + 1, True),
            (amid, ahi, blo, bmid, errors + 1, ~same),  # of a node with itself, the mirror image
        ]
        kept = []
        for p, q, r, s, e, only in parts:
            keep = only & (p < q) & (r < s) & (e <= distance) & ~((p == r) & (q - p == 1))
            kept.append((p[keep], q[keep], r[keep], s[keep], e[keep]))
        p, q, r, s, e = (np.concatenate(x) for x in zip(*kept))
        if len(p):
            todo.append((p, q, r, s, bit + 1, e))
    return label


def _join_tries(distance: int):
    """Per partition sorted by (trie, slices, fp): the links within each trie, as (a, b) pairs of ids."""

    def links(tables: list[pa.Table]) -> pa.RecordBatch:
        t = pa.concat_tables(tables)
        group = t.column("run").to_numpy()
        fp = t.column("fp").to_numpy().view(np.uint64)
        order = np.lexsort((fp, group))
        group, fp, rep = group[order], fp[order], t.column("rep").to_numpy()[order]
        label = trie_links(group, fp, distance)
        linked = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(rep[label[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        rows, runs, last = 0, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            new = np.concatenate(([last != keys[:, 0].tolist()], (np.diff(keys) != 0).any(axis=0)))
            run_of = runs + np.cumsum(new)
            runs, last = int(run_of[-1]), keys[:, -1].tolist()
            held.append(pa.table({"run": run_of, "fp": batch.column(3), "rep": batch.column(4)}))
            rows += batch.num_rows
            if rows >= SLICE:
                # The last run may go on in the next batch; all before it is complete.
                table = pa.concat_tables(held)
                cut = int(np.searchsorted(table.column("run").to_numpy(), runs))
                if cut:
                    yield links([table.slice(0, cut)])
                held, rows = [table.slice(cut)], rows - cut
        if held:
            yield links(held)

    return run


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links of at most ``distance`` differing bits.  A
    null, empty or blank text has fingerprint zero and is linked like any other;
    equal texts always share a group.  Other columns of ``docs`` are left out.
    An empty table gives an empty result.
    """
    fps = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = stored(fps.groupBy("fp").agg(F.min("id").alias("rep")), "distinct-fingerprints")

    blocks = distance + 1
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    values = [F.expr(f"shiftrightunsigned(fp, {a}) & {(1 << (b - a)) - 1}L") for a, b in zip(edges, edges[1:])]
    keyed = nodes.select("fp", "rep", F.posexplode(F.array(*values)).alias("block", "value"))

    # Roots with more than a slice of fingerprints: slices i and j meet in the run (i, j).
    big = keyed.groupBy("block", "value").count().where(F.col("count") > SLICE)
    big = stored(big.select("block", "value", F.ceil(F.col("count") / SLICE).cast("int").alias("slices")), "large-roots")
    dealt = (
        keyed.join(big, ["block", "value"], "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            F.col("block").cast("long").alias("block"),
            "value",
            (F.least("own", "other") * F.col("slices") + F.greatest("own", "other")).cast("long").alias("pair"),
            "fp",
            "rep",
        )
    )
    links = (
        dealt.repartition("block", "value", "pair")
        .sortWithinPartitions("block", "value", "pair")
        .mapInArrow(_join_tries(distance), "a long, b long")
    )
    groups = components(links).withColumnRenamed("id", "rep")
    reached = nodes.join(groups, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return fps.join(reached, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group; columns stay as they are.

    Documents without an id belong to no group and are all kept.
    """
    named = docs.where(F.col(id_col).isNotNull())
    groups = simhash_groups(named, id_col, text_col, **options)
    kept, (kept_id,) = keyed_by(docs, groups.where(F.col("component_id") == F.col(id_col)).select(id_col), id_col)
    return named.join(kept, F.col(id_col) == F.col(kept_id), "left_semi").union(docs.where(F.col(id_col).isNull()))
