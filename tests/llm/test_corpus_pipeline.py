"""The whole preparation of a corpus on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_clean_documents_stay_once_and_copies_go(spark, data_root, scratch):
    tables = data_root / "sf0.001"
    docs = spark.read.parquet(str(tables / "documents.parquet"))
    labels = spark.read.parquet(str(tables / "labels.parquet"))
    given = docs.collect()
    long = sorted((r for r in given if r["text"] and len(r["text"].split()) > 150), key=lambda r: r["doc_id"])[:6]
    # Made up for the test: copies in capitals, copies with one more word, nulls, blanks and a very long text.
    texts = [r["text"].upper() if r["text"].isascii() else r["text"] for r in long] + [r["text"] + " indeed" for r in long]
    texts += [None, None, "", " \n ", "calm water under the bridge " * 20_000]
    extra = [(10**6 + i, x) for i, x in enumerate(texts)]
    added = spark.createDataFrame(extra, "doc_id long, text string")
    docs.unionByName(added, allowMissingColumns=True).selectExpr("*", "0 AS key").write.parquet(str(scratch / "documents.parquet"))
    labels.write.parquet(str(scratch / "labels.parquet"))

    rows = corpus_pipeline.run(spark, str(scratch)).collect()
    before = {r["doc_id"]: r["text"] for r in given} | dict(extra)
    kept = {r["doc_id"]: r["decoded"] for r in rows}
    assert len(kept) == len(rows) and all(before[i] == x for i, x in kept.items())
    assert len({(x or "").lower() for x in kept.values()}) == len(kept)
    for place, r in enumerate(long):
        assert sum(i in kept for i in (r["doc_id"], 10**6 + place, 10**6 + len(long) + place)) <= 1
    toxic = {r["doc_id"] for r in labels.where("toxic = 1").collect()}
    clean = {(r["text"] or "").lower() for r in given if r["doc_id"] not in toxic}
    assert len(kept) > 0.7 * len(clean)

    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, spark.read.parquet(str(scratch / "documents.parquet")).where("false"), str(scratch))
        assert empty.count() == 0
