"""Personal data in texts: patterns, and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Taking these out is
not enough if a name or a job title that occurs with an address everywhere in the
corpus stays in: it still tells which address it was.  How much a term t tells about
an entity e is their pointwise mutual information, log p(e | t) / p(e); all there is
to tell is the entity's information content, -log p(e).  Terms that tell more than a
set share of it are generalised to a placeholder, or removed above a higher share.

p(e | t) is estimated from whole-corpus counts: documents that hold both,
over documents that hold t.  Copies count in both, so they don't change it.
Few documents say little, so the estimate leans towards p(e), the less the more texts
have both.  One text is not enough by itself, or each of its rare words would count;
it is for words beside the mention that are written as names, with a capital (a rare
word that begins a sentence there counts too).  Copies
count as one text here.  So only entities and terms of several texts are paired
over whole documents, and a list of many addresses in one text costs no more than its length.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import keyed_by, stored

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

# Each pattern finds the leftmost longest matches and fails fast on long runs: a match
# starts where a run starts, or where the last match ended, and never gives back.
# Card and phone numbers carry their digit counts, so other numbers don't match at all.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){8,14}+(?![ ().-]*+[0-9])",
}
#: Texts without these can't match, which spares most of them the search.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

SPAN = "array<struct<start:int,end:int,value:string>>"
#: Characters on either side of a mention within which a word stands beside it.
BESIDE = 40


def spans(text: Column, pattern: Column) -> Column:
    """The matches of a pattern as (start, end, value), in characters, end exclusive."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(steps, empty, add, lambda done: done["spans"])


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a card number have a right check digit."""
    digits = F.reverse(F.regexp_replace(number, "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_address(ip: Column) -> Column:
    """Whether all parts of a dotted number are at most 255."""
    parts = F.transform(F.split(ip, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))


def found_spans(text: Column, kind: str) -> Column:
    """The valid matches of one kind in a text."""
    found = spans(text, F.lit(PATTERNS[kind]))
    if kind == "ip":
        found = F.filter(found, lambda s: is_address(s["value"]))
    if kind == "card":
        found = F.filter(found, lambda s: passes_luhn(s["value"]))
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(F.array().cast(SPAN)) if NEEDS[kind] else found


def listed(kind: str, found: Column) -> Column:
    """Spans as texts of kind, start and end."""
    return F.transform(found, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _bare(text: Column) -> Column:
    """A text without its e-mail addresses."""
    return F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)


def _terms(text: Column) -> Column:
    """The distinct words of at least three letters, in lower case."""
    words = F.split(F.lower(_bare(text)), r"[^\p{L}]+")
    return F.filter(F.array_distinct(words), lambda w: F.length(w) >= 3)


def _names(text: Column) -> Column:
    """The distinct words of at least three letters that begin with a capital, in lower case."""
    words = F.filter(F.split(_bare(text), r"[^\p{L}]+"), lambda w: w.rlike(r"^\p{Lu}\p{L}{2}"))
    return F.array_distinct(F.transform(words, F.lower))


def disclosing_terms(
    texts: DataFrame, found: DataFrame, doubt: float = 0.25, generalise: float = 0.8, remove: float = 0.95
) -> DataFrame:
    """(entity, term, action): terms that tell at least ``generalise`` of an entity.

    ``texts`` has text; ``found`` has, of each document with any, the entities, the terms,
    a hash of the whole text, and beside, an array of (entity, text).  ``doubt`` is the weight that p(e) keeps after one text with both; each
    further text, and standing beside the entity, multiplies it by the same factor.
    """
    # Copies are one text with a weight.
    found = found.groupBy("hash").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("entities", "terms", "beside")])
    found = stored(found, "texts-with-entities")
    counts = lambda name: (F.sum("copies").alias(name), F.count("*").alias("texts"))
    entities = found.select("copies", F.explode("entities").alias("entity")).groupBy("entity").agg(*counts("with_entity"))
    total = texts.count()
    # The documents with an entity that have a term are at most all that have it.
    terms = found.select("hash", "copies", F.explode("terms").alias("term"))
    near = terms.groupBy("term").agg(*counts("near"))
    # A term in more documents than this tells too little of even the commonest entity.  Only the
    # commonest terms are listed, at most 100 for each term of an average document.
    most = entities.agg(F.max("with_entity")).first()[0] or 0
    limit = max(most**generalise * total ** (1 - generalise) * (1 + 1e-9), (found.agg(F.sum("copies")).first()[0] or 0) / 100)
    common = F.broadcast(near.where(F.col("near") > limit).select("term"))
    # Whole texts pair what occurs in several of them; everything else counts only beside a mention.
    recurring = found.select("hash", F.explode("entities").alias("entity")).join(entities.where("texts > 1").select("entity"), "entity")
    recurring = recurring.groupBy("hash").agg(F.collect_set("entity").alias("entities"))
    together = terms.join(common, "term", "left_anti").join(near.where("texts > 1").select("term"), "term").join(recurring, "hash")
    together = together.select(F.explode("entities").alias("entity"), "term", "copies", F.lit(1).alias("shared"), F.lit(0).alias("beside"))
    beside = found.select(F.explode("beside").alias("b")).select("b.entity", F.explode(_names(F.col("b.text"))).alias("term"))
    beside = beside.join(common, "term", "left_anti").select("entity", "term", F.lit(0), F.lit(0), F.lit(1))
    joint = (
        together.union(beside)
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("both"), F.sum("shared").alias("shared"), F.max("beside").alias("beside"))
        .withColumn("sure", 1 - F.pow(F.lit(doubt), F.when(F.col("shared") > 1, F.col("both")).otherwise(1) + F.col("beside")))
        .where(F.col("sure") >= generalise)
    )
    content = F.log(F.lit(total) / F.col("with_entity"))

    def told(holding: str) -> Column:
        return F.col("sure") * (content + F.log(F.least(F.lit(1.0), F.col("both") / F.col(holding)))) / content

    joint = joint.join(near.drop("texts"), "term").join(entities.drop("texts"), "entity")
    # If only one text has the entity, or the term, all its copies have both.
    joint = joint.withColumn("both", F.when(F.col("both") > 0, F.col("both")).otherwise(F.least("near", "with_entity")))
    joint = joint.where((content > 0) & (told("near") >= generalise))
    joint = stored(joint, "entity-terms")
    candidates = joint.select("term").distinct()
    held = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    held = held.join(candidates, "term", "left_semi")
    return (
        joint.join(held, "term")
        .withColumn("told", told("with_term"))
        .where(F.col("told") >= generalise)
        .select("entity", "term", F.when(F.col("told") >= remove, "remove").otherwise("generalise").alias("action"))
    )


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """All spans of personal data in every whole text.

    Returns ``id_col``, the arrays email, ip, card and phone of (start, end, value), and
    terms, the spans of words that disclose an entity of the same document, with
    value as found.  ``remove`` lists the disclosing words to remove rather than
    generalise.  A null text has no spans; positions count characters.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    matched = texts.select("id", "text", *[found_spans(text, kind).alias(kind) for kind in KINDS])

    def entity(kind: str, span: Column) -> Column:
        return F.xxhash64(F.lit(kind), F.lower(span["value"]))

    def entities(kind: str) -> Column:
        return F.transform(kind, lambda s: entity(kind, s))

    def beside(kind: str) -> Column:
        def around(s: Column) -> Column:
            # Words cut at the outer ends are left out.
            before = F.substring(text, F.greatest(F.lit(1), s["start"] - BESIDE), F.least(F.lit(BESIDE + 1), s["start"]))
            after = F.substring(text, s["end"] + 1, F.lit(BESIDE + 1))
            before = F.when(s["start"] > BESIDE, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before)
            after = F.when(F.length(after) > BESIDE, F.regexp_replace(after, r"\p{L}+$", "")).otherwise(after)
            return F.struct(entity(kind, s).alias("entity"), F.concat_ws(" ", before, after).alias("text"))

        return F.transform(kind, around)

    some = F.greatest(*[F.size(kind) for kind in KINDS]) > 0
    held = [
        F.array_distinct(F.concat(*map(entities, KINDS))).alias("entities"),
        F.when(some, _terms(text)).alias("terms"),
        F.xxhash64(text).alias("hash"),
        F.concat(*map(beside, KINDS)).alias("beside"),
    ]
    found = stored(matched.select("id", *KINDS, *held), "personal-data")

    telling = disclosing_terms(texts, found.where(F.size("entities") > 0), **limits)
    present = found.select("id", F.explode("entities").alias("entity")).distinct()
    by_doc = (
        present.join(telling, "entity")
        .groupBy("id")
        .agg(
            F.concat_ws("|", F.sort_array(F.collect_set("term"))).alias("words"),
            F.sort_array(F.collect_set(F.when(F.col("action") == "remove", F.col("term")))).alias("remove"),
        )
    )
    by_doc = stored(by_doc, "disclosing-words")
    # Terms are letters only, so they are safe inside a pattern.
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "words", F.lit(r")(?!\p{L})"))
    terms = texts.join(by_doc.hint("shuffle_hash"), "id").select("id", spans(text, pattern).alias("terms"), "remove")
    joined = found.select("id", *KINDS).join(terms, "id", "left")
    return joined.select(
        F.col("id").alias(id_col),
        *KINDS,
        F.coalesce("terms", F.array().cast(SPAN)).alias("terms"),
        F.coalesce("remove", F.array().cast("array<string>")).alias("remove"),
    )


def sanitised(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of ``personal_spans`` replaced: entities and terms by their kind in brackets.

    Words to remove leave nothing behind.  Spans that begin inside an earlier one go with it.
    """

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"], s["end"], F.lit(f"[{kind.upper()}]")))

    replaced = [named(kind) for kind in KINDS]
    gone = F.transform(
        "terms",
        lambda s: F.struct(
            s["start"], s["end"], F.when(F.array_contains("remove", F.lower(s["value"])), "").otherwise("[WORD]")
        ),
    )
    parts = "array<struct<start:int,end:int,put:string>>"
    cuts = found.select(id_col, F.sort_array(F.concat(*replaced, gone).cast(parts)).alias("cuts"))
    cuts, (cuts_id, cut_spans) = keyed_by(docs, cuts, id_col)
    text = F.coalesce(text_col, F.lit(""))

    def add(done: Column, cut: Column) -> Column:
        before = F.substring(text, done["at"] + 1, cut["start"] - done["at"])
        put = F.concat(done["out"], before, cut["put"])
        after = F.struct(cut["end"].alias("at"), put.alias("out"))
        overlap = F.struct(F.greatest(done["at"], cut["end"]).alias("at"), done["out"].alias("out"))
        return F.when(cut["start"] < done["at"], overlap).otherwise(after)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(
        cut_spans, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )
    joined = docs.join(cuts, F.col(id_col) == F.col(cuts_id), "left")
    return joined.withColumn(text_col, F.when(F.size(cut_spans) > 0, clean).otherwise(text)).drop(cuts_id, cut_spans)
