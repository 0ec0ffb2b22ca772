"""From raw documents to the shards of a training mix.

Every stage takes the documents that the one before it kept and returns those it keeps itself, as
a table of the same columns; each result is written to the session's shared work folder and read
again, so a stage never repeats the work of an earlier one.

Rows without an id are documents of their own: filtering stages keep them.  A null text counts as an
empty one; both are scored like any other, are nobody's near duplicate, hold no benchmark item, stay in
the mix once and get a shard.  Further columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.decontamination import find_leaks
from tagloom.llm.jaccard_join import group_documents
from tagloom.llm.mixing import copies_of
from tagloom.llm.quality_classifier import score_documents
from tagloom.llm.sharding import add_shards
from tagloom.llm.text import broadcast_if_small, saved
from tagloom.sources.tables import read_named


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``; rows without an id stay."""
    dropped = broadcast_if_small(saved(ids.select("doc_id").distinct(), "dropped-ids"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_documents(docs, read_named(spark, sf_dir, "labels"))
    return _without(docs, scored.where("predicted = 0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near duplicates.

    Rows sharing an id are one document; rows without an id stay.
    """
    groups = group_documents(docs)
    kept = _without(docs, groups.where("component_id <> doc_id"))
    # Whole rows are packed, so that no column of theirs can clash with the one added here.
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("own")
    return kept.select(F.struct("*").alias("row"), "doc_id", own).dropDuplicates(["doc_id", "own"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, read_named(spark, sf_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: never, once or twice."""
    return copies_of(docs, [3, 1, 2])


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``shard`` and their ``slot`` in it."""
    return add_shards(docs, 16)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_targets),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` of a folder of tables."""
    docs = read_named(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
