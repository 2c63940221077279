"""Removal of lines that many documents share.

Long lines are hashed, the hashes are range-partitioned together with the
document, and the occurrences stream through in document order, so that a line
found in a third of all documents spreads over many tasks.  What comes back is
not text but a bitmap per document that says which lines stay; only words of
64 lines that lose a line are stored, so most documents need none.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import ASCII_SPACE, keyed_by, shuffle_parts, stored


def text_lines(text: Column) -> Column:
    """The lines of a text, split at line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def bare_line(line: Column) -> Column:
    """A line without ASCII white space at its ends."""
    return F.btrim(line, F.lit(ASCII_SPACE))


def fold_ascii(line: Column) -> Column:
    """A text that two lines share exactly if they are equal but for the case of A-Z.

    lower() also folds other letters.  Read as Latin-1, those letters are two or more
    characters each, and lower-casing these never makes two letters equal.
    """
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.lower(F.when(ascii_only, line).otherwise(F.decode(line.cast("binary"), "ISO-8859-1")))


def shared_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Which lines each document keeps when shared lines stay in one document only.

    A line is shared if its key has at least ``min_chars`` characters and occurs in
    at least ``min_docs`` documents; it stays, with repeats, in the largest id that
    has it.  Returns ``id_col``, ``n_dropped`` and ``keep``, a map from a word's
    number to 64 bits for lines ``64 * word`` onwards, lowest bit first, 1 for lines
    that stay.  Words and documents that lose nothing are left out.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(text_lines(F.col(text_col))).alias("pos", "line"))
    long = lines.select("id", "pos", bare_line(F.col("line")).alias("line")).where(F.char_length("line") >= min_chars)
    keyed = long.select("id", "pos", fold_ascii(F.col("line")).alias("key"))
    # Two hashes with different seeds make chance collisions negligible at any size.
    hashed = keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "pos")
    hashed = stored(hashed, "line-hashes")

    parts = shuffle_parts(docs.sparkSession)
    found = (
        hashed.repartitionByRange(parts, "h1", "h2", "id")
        .sortWithinPartitions("h1", "h2", "id", "pos")
        .groupBy("h1", "h2", "id")
        .agg(F.collect_list("pos").alias("lines"))
    )
    shared = (
        found.groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .drop("n")
    )
    shared = stored(shared, "shared-lines")
    dropped = found.join(shared, ["h1", "h2"]).where("id < keeper").select("id", F.explode("lines").alias("pos"))
    words = dropped.groupBy("id", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.count("*").alias("n"), F.bit_or(F.expr("shiftleft(1L, cast(pos % 64 as int))")).alias("gone")
    )
    return words.groupBy("id").agg(
        F.sum("n").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("gone")))).alias("keep"),
    ).withColumnRenamed("id", id_col)


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines whose bit is set in ``keep``."""

    def stays(_: Column, i: Column) -> Column:
        word = F.try_element_at(keep, F.shiftright(i, 6))
        return F.coalesce(F.getbit(word, i % 64) == 1, F.lit(True))

    return F.filter(lines, stays)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the lines that ``shared_line_bitmaps`` drops, and with ``n_lines`` and ``n_dropped``.

    A null text becomes an empty one.  Ids must be unique; other columns pass through.
    """
    keeps = stored(shared_line_bitmaps(docs, id_col, text_col, **options), "line-bitmaps")
    keeps, (keeps_id, n, keep) = keyed_by(docs, keeps, id_col)
    # The bitmaps are the small side: hashing them spares a sort of the texts.
    joined = docs.join(keeps.hint("shuffle_hash"), F.col(id_col) == F.col(keeps_id), "left")
    text, bitmap = F.coalesce(text_col, F.lit("")), F.col(keep)
    return joined.withColumns(
        {
            "n_lines": (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
            "n_dropped": F.coalesce(n, F.lit(0)).cast("long"),
            text_col: F.when(bitmap.isNull(), text).otherwise(F.array_join(kept_lines(text_lines(text), bitmap), "\n")),
        }
    ).drop(keeps_id, n, keep)
