"""Upserts rewrite only the buckets they touch, and a repeated or broken-off one does no harm."""

import pytest
from pyspark.sql import types as T

from tagloom.sources.bucketed import BucketedTable

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("n", T.LongType())])


def summed(current, changes):
    return current.unionByName(changes).groupBy("key").sum("n").toDF("key", "n").where("n <> 0")


def test_upserts(spark, scratch):
    table = BucketedTable(f"{scratch}/t", SCHEMA, ("key",), 8)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)
    held = lambda: {tuple(r) for r in table.read(spark).collect()}
    assert held() == set() and table.version(spark) == -1
    table.upsert(rows(*[(k, 1) for k in range(100)]), summed, 0)
    assert held() == {(k, 1) for k in range(100)}
    table.upsert(rows((5, 2), (100, 7)), summed, 1)
    expected = {(k, 1) for k in range(100) if k != 5} | {(5, 3), (100, 7)}
    assert held() == expected and table.written_by(spark, 1).count() < 50
    # The same batch again, as after a restart: nothing is added twice.
    table.upsert(rows((5, 2), (100, 7)), summed, 1)
    assert held() == expected
    # An upsert that broke off before its manifest was complete doesn't count.
    with open(f"{scratch}/t/manifest/unfinished", "w") as file:
        file.write("{")
    assert held() == expected
    table.upsert(rows(*[(k, -n) for k, n in expected]), summed, 2)
    assert held() == set() and table.version(spark) == 2
    table.upsert(rows(), summed, 3)
    table.upsert(rows((1, 1)), summed, 4)
    assert held() == {(1, 1)}
    with pytest.raises(ValueError, match="8 buckets"):
        BucketedTable(f"{scratch}/t", SCHEMA, ("key",), 4).read(spark)
