"""The corpus pipeline as a whole, and each of its stages on odd documents."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def tables(spark, odd_documents, tmp_path_factory):
    """Made-up tables: clean, toxic and copied documents, one with a benchmark item, one with a credential."""
    folder = str(tmp_path_factory.mktemp("tables"))
    item = prose(30, 900)
    texts = {100 + i: prose(60, 100 + i) for i in range(120)}
    texts |= {300 + i: prose(50, 300 + i).replace("river", "idiot") + " you stupid idiot, shut up" for i in range(60)}
    texts |= {400: texts[100], 401: f"{prose(40, 401)} {item} {prose(40, 402)}",
              402: f'{prose(40, 403)} password = "Zq7$w9Lm2!x" {prose(9, 404)}'}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = odd_documents.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"),
                               F.length("text").cast("long").alias("n_chars"))
    spark.createDataFrame(rows, schema).unionByName(odd).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(300 <= i < 360)) for i in texts if i < 400]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, tables):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, tables).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & {400, 401} and len(kept & set(range(300, 360))) <= 3
    assert len(kept & set(range(100, 220))) >= 117 and 402 in kept
    digest = {r.doc_id: r.decoded_sha256 for r in rows}
    assert digest[101] == hashlib.sha256(documents[101].encode()).hexdigest()
    assert digest[402] != hashlib.sha256(documents[402].encode()).hexdigest()  # the credential is gone


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables_and_extra_columns(spark, tables, name, stage):
    documents = spark.read.parquet(f"{tables}/documents.parquet").withColumn("score", F.lit("x")).withColumn("start", F.lit(1))
    odd = documents.where("doc_id is null or doc_id < 100")
    kept = stage(spark, odd, tables)
    assert 0 < kept.count() <= odd.count()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert kept.columns == documents.columns == [*COLUMNS, "score", "start"]
    assert stage(spark, documents.limit(0), tables).count() == 0
