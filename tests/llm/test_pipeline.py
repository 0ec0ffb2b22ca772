import corpus_pipeline
import pytest
from pyspark.sql import functions as F


def test_stages_keep_the_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        assert kept.count() > 0 and stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_odd_rows_and_clashing_columns(spark, data_root, name):
    """Rows without id, text or source (made up), and columns with names that stages use themselves."""
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    prose = docs.orderBy("doc_id").first().text
    odd = spark.createDataFrame([(None, f"{prose} {k}", "en", "s1", 1) for k in range(40)] + [
        (None, None, None, None, None), (-1, None, "en", None, 0), (-2, "", None, "s1", 0), (-3, " ", "en", "s1", 1)], docs.schema)
    extra = ["_copy", "_row", "row", "copies", "_bucket", "_place", "_start", "key", "content", "node", "own"]
    docs = docs.unionByName(odd).withColumns({c: F.lit(c) for c in extra})
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    rows = kept.collect()
    assert set(docs.columns) <= set(kept.columns) and all(r[c] == c for r in rows for c in extra)
    if name == "source mixing":
        words = lambda rows: sum(len((r.text or "").split()) for r in rows)
        assert abs(words(rows) - 1.5 * words(docs.collect())) < 0.1 * words(docs.collect())
    if name == "sharding":
        assert len(rows) == docs.count() and len({(r.shard, r.slot) for r in rows}) == len(rows)
        assert len({r.shard for r in rows if r.doc_id is None}) > 5
    if name == "near duplicates":
        assert sum(r.doc_id is None for r in rows) == 41
