"""The text jobs as named queries: functions of (session, folder with the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_pair, containment, credentials, language, personal, phrases, quality, repeats, search, sharding, simhash, toxicity, warc)
from tarmac.session import run_dir

SHARDS = 24
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(key: str, folds: int) -> F.Column:
    """A fold from 0, by the CRC-32 of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def rank_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def fit_toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The toxicity network, fitted on labelled documents outside fold 0 of 5."""
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0)
    return toxicity.fit_toxicity(documents, labels)


def credential_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a credential in `documents`, with its place and verdict; values appear as digests only."""
    found = credentials.scan_credentials(_table(spark, folder, "documents"), path="source")
    return found.select(
        "doc_id", "ordinal", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        "score", "is_credential")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; fold 0 of 5 is held out from training."""
    documents = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(documents, fit_toxicity_model(spark, documents, folder))
    return scored.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; fold 1 of 3 is held out from training."""
    documents = _table(spark, folder, "documents")
    model = language.fit_languages(documents.where(_fold("doc_id", 3) != 1))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return containment.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and digests of its ids and of the text decoded from them."""
    encoded = byte_pair.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), rank_path(), ids=False)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it is worth keeping.

    Documents of under ten words, or with more than a fifth of their words in
    repeated 5-word windows, fail outright; the vote of the rules decides on
    the others.
    """
    judged = quality.judge_quality(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("good")).alias("kept"), "p_good")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write `pages` to compressed web archives and list the records read back from them."""
    path = f"{run_dir(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, folder, "pages"), path, least_revisit=0)
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier 20-word passage, and a digest of the others."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), window=20, texts=False)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language in `documents` whose words most favour each other's company."""
    return phrases.find_collocations(_table(spark, folder, "documents"), least=100, best=2000)


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), best=20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number, places and a digest of the personal data in every document; further kinds stand in `spans` only."""
    found = personal.find_personal_data(_table(spark, folder, "documents"))
    base = ["email", "ip", "card", "phone"]
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
