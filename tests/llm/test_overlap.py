"""Groups by shingle overlap against brute force over all pairs."""

import random

import numpy as np

from flowlens.llm import overlap
from flowlens.llm.overlap import InvertedLists, least_overlap, similar_groups


def slow_sets(texts, size=5):
    found = {}
    for key, text in texts.items():
        words = (text or "").encode().lower().split()
        found[key] = {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    return found


def slow_groups(texts, percent=80):
    sets, group = slow_sets(texts), {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {k: (len(sets[k]), group[k]) for k in texts}


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_search_finds_every_similar_set():
    draw = np.random.default_rng(3)
    base = [np.unique(draw.integers(0, 400, 60)).astype(np.uint64) for _ in range(5)]
    sets = [np.unique(np.concatenate([b[: len(b) - k], draw.integers(0, 400, k).astype(np.uint64)])) for b in base for k in range(12)]
    index = InvertedLists(sets, 80)
    for wanted in sets:
        sizes = [(len(np.intersect1d(wanted, s)), len(s)) for s in sets]
        want = [i for i, (common, n) in enumerate(sizes) if common >= least_overlap(len(wanted), n, 80)]
        assert list(index.search(wanted, lambda i: False)) == want


def test_groups_match_all_pairs(spark, docs, texts, monkeypatch):
    assert {r[0]: tuple(r[1:]) for r in similar_groups(docs).collect()} == slow_groups(texts)
    draw = random.Random(5)
    stock = [f"stock{i}" for i in range(40)]  # a passage that many of these made-up texts share
    made = {}
    for family in range(6):
        words = [f"w{draw.randrange(500)}" for _ in range(80)] + (stock if family % 2 else [])
        for _ in range(8):
            made[len(made) * 3 % 97 + 1000 * family] = edited(draw, words, draw.randrange(7))
    rows = spark.createDataFrame(list(made.items()), "doc_id long, text string").repartition(4)
    want = slow_groups(made)
    assert len({g for _, g in want.values()}) not in (1, len(made))
    assert {r[0]: tuple(r[1:]) for r in similar_groups(rows).collect()} == want
    monkeypatch.setattr(overlap, "CELL_SHINGLES", 200)  # groups are dealt out over several cells
    monkeypatch.setattr(overlap, "BROADCAST_IDS", 0)
    assert {r[0]: tuple(r[1:]) for r in similar_groups(rows).collect()} == want


def test_missing_and_repeated_ids(spark):
    text = "a b c d e f g"
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "alone and without any id"), (9, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(rows).collect()), key=str) == [
        (4, 3, 4), (4, 3, 4), (9, 0, 9), (None, 1, None), (None, 3, 4)
    ]
    assert similar_groups(rows.limit(0)).count() == 0


def test_sets_stay_where_they_are_while_few_are_looked_up(spark):
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4]), (3, [4, 5, 6, 7])], "id long, tokens array<long>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = overlap._mostly_shared(sets, 80)
        assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
        assert {r.id for r in left.collect()} == {1, 2}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
