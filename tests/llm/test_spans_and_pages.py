"""Personal data, benchmark overlaps and web archives on made-up rows."""

import base64
import hashlib
import random
import re
import time
from itertools import combinations

from flowlens.llm.decontaminate import MASKS, benchmark_overlaps, drop_contaminated
from flowlens.llm.disclosure import KINDS, personal_spans, sanitised
from flowlens.llm.token_files import read_token_files, write_token_files
from flowlens.llm.warc import read_warc, write_warc


def luhn(digits):
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def test_patterns_match_the_plain_rules(spark):
    """The texts are random mixes of made-up numbers and addresses."""
    random.seed(5)
    bits = "1 4 0 22 255 256 . - + ( ) @ a b.c _ é 😀 4111111111111111 4111-1111 x@y.zz 1.2.3.4 00".split(" ") + [" ", "\n"]
    rows = [(i, "".join(random.choice(bits) for _ in range(random.randrange(40)))) for i in range(1_500)]
    found = {r.doc_id: r for r in personal_spans(spark.createDataFrame([*rows, (-1, None)], "doc_id long, text string")).collect()}
    for i, text in rows:
        for kind, (pattern, valid) in RULES.items():
            expected = [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, text) if valid(m[0])]
            assert [tuple(s) for s in found[i][kind]] == expected
    assert all(found[-1][kind] == [] for kind in KINDS)


def test_terms_that_give_an_address_away(spark):
    """A made-up name stands next to one address everywhere; common words stand next to all."""
    fill = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    random.seed(1)

    def words(n):
        return " ".join(random.choices(fill, k=n))

    rows = [(i, f"{words(8)} Quillfeather {words(3)} q@mail.example {words(9)}") for i in range(6)]
    rows += [(i, f"{words(12)} u{i % 7}@mail.example {words(9)}") for i in range(6, 60)]
    rows += [(i, words(30)) for i in range(60, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_spans(docs)
    terms = {r.doc_id: [s.value for s in r.terms] for r in found.collect()}
    assert terms == {i: ["Quillfeather"] if i < 6 else [] for i in range(200)}
    clean = {r.doc_id: r.text for r in sanitised(docs, found).collect()}
    assert not any("@" in t or "Quillfeather" in t for t in clean.values())
    assert "[EMAIL]" in clean[3] and clean[100] == dict(rows)[100]
    assert personal_spans(docs.limit(0)).count() == 0


def test_copies_do_not_hide_a_telling_name(spark):
    """A made-up name and address stand together in 6 texts, one of which has 50 copies."""
    texts = [f"{'word ' * i}Quillfeather q@mail.example{' other' * i}" for i in range(1, 7)] + ["word other"] * 300
    rows = list(enumerate(texts + texts[:1] * 50))
    terms = {r.doc_id: [s.value for s in r.terms] for r in personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert terms == {i: ["Quillfeather"] if "@" in text else [] for i, text in rows}


def test_a_name_far_from_its_address_is_found(spark):
    """A made-up name heads 4 long texts that end with the same made-up address."""
    rows = [(i, f"Quillfeather{' word' * (100 + i)} q@mail.example") for i in range(4)] + [(i, "word " * i) for i in range(4, 300)]
    terms = {r.doc_id: [s.value for s in r.terms] for r in personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert terms == {i: ["Quillfeather"] if i < 4 else [] for i in range(300)}


def test_names_beside_rare_addresses_are_found(spark):
    """Made-up names stand beside made-up addresses of one or two documents, whose other rare words stay."""
    random.seed(3)

    def rare():
        return " ".join("".join(random.choices("bcdfghjk", k=9)) for _ in range(20)) + " word" * 12

    rows = [(0, f"{rare()} Quillfeather q@mail.example{' word' * 12}"), (1, f"Marrowby m@mail.example{' word' * 12} {rare()}")]
    rows += [(2, f"{rare()} Marrowby, m@mail.example"), *((i, rare()) for i in range(3, 300))]
    copy = f"{rare()} n@mail.example"
    rows += [(300, copy), (301, copy), (302, copy)]
    terms = {r.doc_id: [s.value for s in r.terms] for r in personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert terms == {i: {0: ["Quillfeather"], 1: ["Marrowby"], 2: ["Marrowby"]}.get(i, []) for i, _ in rows}


def test_rare_filler_beside_an_address_stays(spark):
    fill = [f"{i} plain words stand here" for i in range(300)]
    rows = list(enumerate(fill)) + [(900, "please contact quizzaciously via zed@made.example about the umbrels we saw")]
    rows += [(901, "you can ask Marrowby at yan@made.example today")]
    found = personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: [s.value for s in r.terms] for r in found.collect() if r.terms} == {901: ["Marrowby"]}


def test_many_addresses_and_words_in_one_text(spark):
    addresses = " ".join(f"u{i}@made.example" for i in range(2_000))
    words = " ".join("".join(chr(97 + int(d)) for d in f"{i:05d}") for i in range(8_000))
    table = spark.createDataFrame([(1, f"{addresses} {words}"), (2, "nothing here")], "doc_id long, text string")
    begun = time.monotonic()
    assert {r.doc_id: len(r.email) for r in personal_spans(table).collect()} == {1: 2_000, 2: 0}
    assert time.monotonic() - begun < 60


def test_overlaps_tolerate_replaced_words(spark):
    random.seed(2)

    def new(n):
        return ["".join(random.choices("abcdefghij", k=7)) for _ in range(n)]

    items = {i: new(14 + i) for i in range(20)}
    rows, expected = [(-1, None), (-2, ""), (-3, " ".join(items[5][:12]))], {}
    for i, item in items.items():
        changed = list(item)
        for at in random.sample(range(len(item)), 2):
            changed[at] = "other"
        text = " ".join(new(30) + [w.upper() + "," for w in changed] + new(30))
        rows += [(i, text), (100 + i, " ".join(new(90)))]
        expected[i] = i
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(None, None), (99, "short")], "item_id long, text string")
    found = {r.doc_id: r.item_id for r in benchmark_overlaps(docs, tests, min_words=12).collect()}
    found.pop(-3)
    assert found == expected
    assert {r.doc_id for r in drop_contaminated(docs, tests, min_words=13).collect()} == {-1, -2, -3, *range(100, 120)}
    assert benchmark_overlaps(docs, tests.limit(0)).count() == benchmark_overlaps(docs.limit(0), tests).count() == 0


def test_short_items_count_when_whole(spark):
    item = "which made-up river runs past nine stone towers at dawn"  # ten words
    rows = [(1, f"so: {item.upper()}? yes"), (2, item.replace("nine", "ten")), (3, "river runs past nine stone towers"), (4, "Oslo")]
    tests = spark.createDataFrame([(7, item), (8, "Oslo"), (9, None), (10, "runs past nine stone towers")], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), tests)
    assert {tuple(r) for r in found.collect()} == {(1, 7, 10, 10), (1, 10, 5, 5), (3, 10, 5, 5)}


def test_masks_find_every_passage_that_is_equal_enough():
    """Every way to replace a fifth of the words leaves a window of some mask whole."""
    for n in range(13, 21):
        windows = [sum(1 << at + k for k, c in enumerate(m) if c == "1") for m in MASKS for at in range(n - len(m) + 1)]
        for replaced in combinations(range(n), n // 5):
            gone = sum(1 << at for at in replaced)
            assert any(not window & gone for window in windows), (n, replaced)


def test_archives_round_trip(spark, scratch):
    rows = [(i, f"http://a.example/{i}\r\nx", ["<p>one</p>", "", None, f"<p>é {i}</p>\r\n\r\n"][i % 4]) for i in range(60)]
    rows.append((99, None, "x" * 200_000))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    manifest = write_warc(pages, f"{scratch}/a", max_file_bytes=4_000, shards=3)
    found = {r.page_id: r for r in read_warc(manifest, f"{scratch}/a").collect()}
    first = {}
    assert len(found) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        refers = first.setdefault(payload, i)
        row = found[i]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if refers == i else ("revisit", refers))
        assert row.payload == (payload if refers == i else None)
    again = write_warc(pages.repartition(2), f"{scratch}/b", max_file_bytes=4_000, shards=3)
    assert manifest.count() > 3
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, manifest.collect()))
    assert write_warc(pages.limit(0), f"{scratch}/c").count() == 0


def test_pages_and_documents_without_an_id_are_left_out(spark, scratch, tokenizer_dir):
    pages = spark.createDataFrame([(None, "u", "<p>a</p>"), (3, "u", "<p>a</p>")], "page_id long, url string, html string")
    assert [r.page_id for r in read_warc(write_warc(pages, f"{scratch}/pages"), f"{scratch}/pages").collect()] == [3]
    docs = spark.createDataFrame([(None, "one text"), (3, "one text")], "doc_id long, text string")
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as source:
        manifest = write_token_files(docs, source.read(), f"{scratch}/tokens", end_id=0)
    assert [r.doc_id for r in read_token_files(spark, manifest, f"{scratch}/tokens").collect()] == [3]
