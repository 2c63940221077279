"""SimHash groups, shared lines and repeated passages against brute force."""

import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from flowlens.llm import simhash
from flowlens.llm.components import components
from flowlens.llm.lines import drop_shared_lines
from flowlens.llm.repeats import LENGTH, remove_repeats
from flowlens.llm.simhash import keep_one_per_group, simhash_groups, trie_links


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(fps, distance=4):
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= distance
    label = np.arange(len(fps))
    while True:
        least = np.where(near, label[None, :], len(fps)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def test_trie_finds_every_link():
    draw = np.random.default_rng(1)
    fps = set(draw.integers(0, 2**63, 100).tolist())
    for fp in list(fps):
        for _ in range(4):
            for bit in draw.integers(0, 64, draw.integers(1, 8)):
                fp ^= 1 << int(bit)
            fps.add(fp)
    fps = np.array(sorted(fps), dtype=np.uint64)
    assert (trie_links(np.zeros(len(fps)), fps, 4) == slow_groups(fps)).all()


def test_simhash_groups(spark, docs, texts, monkeypatch):
    found = {r[0]: (int(r[1], 16), r[2]) for r in simhash_groups(docs).collect()}
    fps = np.array([slow_fingerprint(texts[i]) for i in sorted(texts)], dtype=np.uint64)
    assert found == {i: (int(fps[i]), int(g)) for i, g in enumerate(slow_groups(fps))}
    monkeypatch.setattr(simhash, "SLICE", 2)  # large roots are dealt out in slices
    assert {r[0]: (int(r[1], 16), r[2]) for r in simhash_groups(docs).collect()} == found
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g for _, g in found.values()}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_shared_lines_stay_in_the_last_document(docs, texts):
    def key(line):
        return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    where = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                where[key(line)].add(i)
    gone = {k: max(ids) for k, ids in where.items() if len(ids) >= 5}
    assert gone
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs).collect()}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if gone.get(key(x), i) == i]
        assert found[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_repeated_bytes(spark, docs, texts):
    random.seed(3)
    base = "".join(random.choice("abcdé \n") for _ in range(2000))
    rows = dict(texts)
    del rows[12]  # too long for the slow version
    for i in range(100, 220):
        cuts = [(random.randrange(1900), random.choice([10, 49, 50, 51, 90])) for _ in range(random.randrange(6))]
        rows[i] = "".join(base[a : a + n] for a, n in cuts) + "a" * random.choice([0, 49, 150])
    first = {}
    for i in sorted(rows):
        data = rows[i].encode()
        for at in range(len(data) - LENGTH + 1):
            first.setdefault(data[at : at + LENGTH], i)
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in remove_repeats(table).collect()}
    assert len(found) == len(rows)
    for i, text in rows.items():
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - LENGTH + 1):
            if first[data[at : at + LENGTH]] < i:
                gone[at : at + LENGTH] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(data) else 0
        assert (found[i].kept, found[i].n_removed, found[i].n_spans) == (kept, len(data) - len(kept), spans)
    assert remove_repeats(docs).count() == len(texts)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_documents_without_an_id_are_kept(spark):
    rows = [(1, "same text"), (2, "same text"), (None, "same text"), (None, "another text"), (None, None)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], *rows[2:]]))
