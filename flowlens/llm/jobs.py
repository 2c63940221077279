"""Corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.bpe import decode_ids, encode_texts, load_ranks
from flowlens.llm.decontaminate import benchmark_overlaps
from flowlens.llm.disclosure import KINDS, listed, personal_spans
from flowlens.llm.lines import drop_shared_lines
from flowlens.llm.negatives import hard_negatives
from flowlens.llm.overlap import similar_groups
from flowlens.llm.quality_model import fit_quality_model, score_quality
from flowlens.llm.quality_rules import apply_quality_rules, fit_quality_rules
from flowlens.llm.repeats import remove_repeats
from flowlens.llm.simhash import simhash_groups
from flowlens.llm.textstats import held_out
from flowlens.llm.token_files import read_token_files, write_token_files
from flowlens.llm.vectors import finite_vectors
from flowlens.llm.warc import read_warc, write_warc
from flowlens.llm.whitening import whiten
from flowlens.session import run_dir
from flowlens.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses as shared ones, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = drop_shared_lines(docs)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def token_files(spark: SparkSession, tables_dir: str, definition: str | None = None) -> DataFrame:
    """Every document's place and checksum in the token files that this run writes, as read back."""
    with open(definition or _tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as source:
        text = source.read()
    folder = run_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, tables_dir, "documents"), text, folder, end_id=0)
    read = read_token_files(spark, manifest, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Per document, the number and digest of its byte-level BPE ids, and the digest of their decoding."""
    vocabulary = load_ranks(ranks or _tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents")
    return token_digests(decode_ids(encode_texts(docs, vocabulary), vocabulary))


def token_digests(tokens: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of rows with ids and decoded bytes."""
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return apply_quality_rules(docs, fit_quality_rules(docs, read_table(spark, tables_dir, "labels")))


def quality_scores(spark: SparkSession, tables_dir: str, min_score: float = 0.3) -> DataFrame:
    """Every document's quality score and predicted label, and whether it was held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= min_score).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the longest overlap for each item."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record in the archives that this run writes, as read back."""
    folder = run_dir(spark, "warc")
    manifest = write_warc(read_table(spark, tables_dir, "pages"), folder)
    return read_warc(manifest, folder).drop("url", "payload")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of personal-data matches by kind and all spans, disclosing words included."""
    found = personal_spans(read_table(spark, tables_dir, "documents"))
    base = F.concat(*[listed(kind, F.col(kind)) for kind in KINDS])
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("term", F.col("terms"))), ",").alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes repeat earlier documents, and a digest of what stays without them."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def overlapping_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of distinct five-word shingles and its group by Jaccard similarity of 0.8 or more."""
    found = similar_groups(read_table(spark, tables_dir, "documents"), shingle=5, percent=80)
    return found.withColumnRenamed("id", "doc_id")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding and its nearest rows of the same label, the hardest rows of other labels.

    Every seventh row first takes the next of the ten labels, so that the labels
    hold mistakes for the miner to bring up.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0, label)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 components of largest variance, scaled to unit variance.

    Components are rounded to 64ths and moved far from zero, which shows whether the centring is exact.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    rows = finite_vectors(read_table(spark, tables_dir, "embeddings"), "embedding").withColumn("embedding", whole)
    return whiten(rows, components=32).withColumnRenamed("id", "vec_id")
