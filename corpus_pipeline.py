"""Prepare the table `documents` for training a language model, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet and read again. All but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_pair, containment, credentials, simhash, toxicity
from tarmac.llm.queries import fit_toxicity_model, rank_path
from tarmac.session import run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity network rejects."""
    return toxicity.drop_toxic(docs, fit_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked by two or fewer differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the table `benchmark`."""
    return containment.drop_containing(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def hide_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials within the texts, and bring n_chars up to date where one was replaced."""
    masked = credentials.mask_credentials(docs, credentials.scan_credentials(docs, path="source"))
    length = F.when(F.col("text").contains(credentials.MASK), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, their number, and digests of the ids and of the text they decode to."""
    return byte_pair.encode_texts(docs, rank_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("credentials", hide_credentials),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` in sf_dir."""
    docs, base = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
