"""Quality models on made-up documents: counts by brute force, accuracy on held-out rows."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from flowlens.llm.quality_model import fit_machine, fit_quality_model, score_quality
from flowlens.llm.quality_rules import apply_quality_rules, fit_quality_rules, fit_trees
from flowlens.llm.textstats import counts, held_out


@pytest.fixture(scope="module")
def labelled_docs(spark):
    """Plain sentences are good; shouted or endlessly repeated ones are not."""
    draw = np.random.default_rng(2)
    words = ["river", "stone", "quiet", "morning", "carries", "under", "the", "a", "old", "bridge", "slowly", "and"]
    rows = []
    for i in range(600):
        text = " ".join(draw.choice(words, 60)) + "."
        bad = i % 4 == 0
        rows.append((i, (text.upper().replace(" ", "!! ") if i % 8 else "spam " * 60) if bad else text, int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(3)
    return table.drop("quality"), table.drop("text")


def test_counts(texts):
    for text in [*list(texts.values())[:-1], "a b c d e a b c d e a b", "q w e r t y q w e r t"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert counts(text) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_trees_respect_falling_features():
    draw = np.random.default_rng(3)
    x = draw.random((2_000, 2))
    y = ((x[:, 0] < 0.5) ^ (draw.random(2_000) < 0.1) ^ (x[:, 0] > 0.9)).astype(float)
    trees = fit_trees(x, y, np.array([-1, 0]))
    for other in (0.1, 0.6):
        line = np.stack([np.linspace(0, 1, 200), np.full(200, other)], axis=1)
        assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_held_out_accuracy(labelled_docs, docs, texts):
    table, labels = labelled_docs
    trees, machine = fit_quality_rules(table, labels), fit_quality_model(table, labels)
    ruled = apply_quality_rules(table, trees, min_words=0, max_repeated=100).select("doc_id", "kept")
    scored = score_quality(table, machine).selectExpr("doc_id", "score >= 0.3 as good", "text")
    rows = ruled.join(scored, "doc_id").join(labels, "doc_id").where(held_out()).collect()
    assert {r.doc_id for r in rows} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r.kept == bool(r.quality) for r in rows]) > 0.95
    assert np.mean([r.good == bool(r.quality) for r in rows]) > 0.95
    assert apply_quality_rules(docs, trees).count() == score_quality(docs, machine).count() == len(texts)
    assert score_quality(docs.limit(0), machine).count() == apply_quality_rules(docs.limit(0), trees).count() == 0


def test_models_without_labels(labelled_docs):
    table, labels = labelled_docs
    assert 0 < fit_quality_rules(table, labels.limit(0)).score(np.zeros((1, 11)))[0] < 1
    assert fit_machine([], np.zeros((0, 12)), np.zeros(0)).bias == 0


def test_pairwise_sum_is_the_sum_over_pairs(labelled_docs):
    machine = fit_quality_model(*labelled_docs)
    words, dense = [np.array([3, 9, 40])], np.ones((1, 12))
    number, value, starts = machine.inputs(words, dense)
    v = machine.vectors[number] * value[:, None]
    pairs = sum(v[i] @ v[j] for i in range(len(v)) for j in range(i))
    assert np.isclose(machine.parts(number, value, starts)[0][0], machine.bias + machine.weights[number] @ value + pairs)
