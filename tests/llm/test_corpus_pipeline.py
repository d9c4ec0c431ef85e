"""The pipeline stage by stage, on documents with odd rows and columns named like those of the stages."""

import os
import random

import corpus_pipeline
from riverkit.llm import exact_dedup, language, near_dedup
from tests.llm.test_documents import made_up_text

SCHEMA = "doc_id long, text string, lang string, score double, lang_pred string"


def documents(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, lang, 80), lang, 7.5, "mine") for i, lang in enumerate(["en", "de", "fr"] * 20)]
    foreign = " ".join("".join(rng.choices("абвгдежз", k=6)) for _ in range(60))
    return spark.createDataFrame([
        *rows, (100, foreign, None, 7.5, "mine"), (101, made_up_text(rng, "de", 80), None, 7.5, "mine"), (102, None, "en", 7.5, "mine"),
        (103, "12 34", None, 7.5, "mine"), (104, rows[0][1].upper(), "en", 7.5, "mine"), (105, rows[1][1] + " more", "de", 7.5, "mine"),
    ], SCHEMA)


def test_stages(spark, workdir):
    docs = documents(spark)
    item = " ".join(docs.where("doc_id = 5").first().text.split()[10:50])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(workdir, "benchmark.parquet"))
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, workdir).checkpoint()
        assert kept.columns == docs.columns and kept.where("score <> 7.5 or lang_pred <> 'mine'").isEmpty()
        gone.append({x.doc_id for x in docs.select("doc_id").exceptAll(kept.select("doc_id")).collect()})
        docs = kept
    assert gone == [{100, 102, 103}, {104}, {105}, {5}]
    assert docs.where("doc_id = 101").first().lang == "de"
    last = corpus_pipeline.STAGES[-1][1](spark, docs, workdir)
    assert last.count() == docs.count() and last.where("not restored").isEmpty()


def test_run_reads_and_writes_whole_tables(spark, workdir):
    documents(spark).write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([(1, "no such item")], "item_id long, text string").write.parquet(os.path.join(workdir, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, workdir).count() == 61


def test_exact_copies_keep_every_text(spark):
    def kept(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, note string")
        return sorted(map(tuple, exact_dedup.without_exact_duplicates(docs).select("doc_id", "text").collect()), key=str)

    assert kept([(1, "z", "a"), (2, "z", "b"), (2, "only here", "c")]) == [(1, "z"), (2, "only here")]
    assert kept([(1, "z", "a"), (1, "z", "a"), (1, "Z", "b")]) in ([(1, "z")], [(1, "Z")])
    assert kept([(None, "z", "a"), (None, "z", "b"), (None, "y", "b"), (3, "y", "c")]) == [(3, "y"), (None, "z")]


def test_every_text_of_a_large_batch_has_its_shingles(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    try:
        docs = spark.range(0, 70_000, 1, 1).selectExpr("id AS doc_id", "concat('w', id) AS text")
        assert near_dedup.near_duplicates(docs).where("n_shingles <> 1").isEmpty()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_labelled_documents_stay(spark):
    """Even those that fit their language worst, such as a single odd word."""
    docs = spark.createDataFrame([(i, x, "en") for i, x in enumerate(["the and thing", "of her", "qqq"] * 9)], "doc_id long, text string, lang string")
    assert language.in_known_language(docs).count() == 27
