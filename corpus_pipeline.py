"""From raw documents to token ids, stage by stage.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns documents with the same columns; the last returns
token ids.  ``run`` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.bpe import encode_texts, load_ranks
from flowlens.llm.common import stored
from flowlens.llm.decontaminate import drop_contaminated
from flowlens.llm.lines import drop_shared_lines
from flowlens.llm.quality_model import fit_quality_model, score_quality
from flowlens.llm.simhash import keep_one_per_group
from flowlens.sources.tables import read_table

MIN_SCORE = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= MIN_SCORE).drop("score")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all but one of them."""
    left = drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return left.select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest id of every group of near duplicates."""
    return keep_one_per_group(docs, shingle=4, distance=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every remaining document."""
    return encode_texts(docs, load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line deduplication", remove_shared_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
