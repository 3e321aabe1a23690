"""The corpus pipeline on a small made-up folder of documents, secrets included."""

from __future__ import annotations

import corpus_pipeline

from .test_operators import _prose


def test_each_stage_acts_and_keeps_clean_documents(spark, tmp_path):
    clean = [(i, _prose(i, 120), "xx", "s", 1) for i in range(60)]
    rows = clean + [(100, clean[0][1] + " end", "xx", "s", 1), (101, "too short", "xx", "s", 1), (102, None, None, None, None),
                    (103, _prose(3000, 90) + " password=abcdefgh12345678", "xx", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.collect()})
    ids = {i for i, *_ in clean} | {103}
    assert kept == [ids | {100}, ids | {100}, ids, ids]
    text = docs.where("doc_id = 103").first()["text"]
    assert text.endswith(" [secret]") and "abcdefgh" not in text
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == ids


def test_stages_treat_rows_without_an_id_and_repeated_rows_like_others(spark, tmp_path):
    """Every stage, on rows without an id, copies of a row, one id for two texts, and no row at all."""
    clean = [(i, _prose(i, 120), "xx", "s", 1) for i in range(60)]
    secret = _prose(3000, 90) + " password=abcdefgh12345678"  # made up
    odd = [clean[0], clean[0], (1, _prose(500, 130), "xx", "s", 1), (None, _prose(501, 130), "xx", "s", 1), (None, clean[5][1], "xx", "s", 1),
           (None, "too short", "xx", "s", 1), (7, "short", None, None, None), (None, secret, "xx", "s", 1), (None, secret, "xx", "s", 1)]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string, n_chars int")
    nothing, sizes = docs.where("false"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        sizes.append(docs.count())
        assert stage(spark, nothing, str(tmp_path)).count() == 0
    assert sizes == [67, 67, 63, 63]
    found = docs.collect()
    assert sorted(r["doc_id"] for r in found if r["doc_id"] is not None) == sorted([*range(60), 1])
    assert sum(r["text"].endswith(" [secret]") for r in found) == 1
    assert corpus_pipeline.STAGES[-1][1](spark, nothing, str(tmp_path)).count() == 0
