"""From raw documents to training ids: reject poor texts, keep one of each group of near copies, cut
repeated passages, drop documents that contain benchmark items, and encode the rest.

Each stage takes (spark, docs, tables_dir) and returns a table that is written and read again before
the next one.  Labels and benchmark items come from ``tables_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm import latent, phrases, pieces, quality, simhash
from cargolens.llm.scratch import Scratch


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages of twenty or more words that an earlier document has."""
    cut = phrases.without_repeats(docs, window=20)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    bench = latent.read_benchmark(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return latent.without_leaks(docs, latent.fit_space(docs, bench))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(docs, pieces.load_pieces(model))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
