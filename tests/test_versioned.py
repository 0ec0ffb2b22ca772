import os
from tagloom.sources.versioned import latest_version, read_latest, write_next


def test_empty_and_unfinished_versions(spark, scratch):
    rows, path = spark.range(3), f"{scratch}/table"
    assert latest_version(spark, path) is None
    assert write_next(rows.limit(0), path) == 0
    assert read_latest(spark, path, rows.schema).count() == 0
    assert write_next(rows, path) == 1
    os.makedirs(f"{path}/version=2")  # an update that failed half-way
    assert latest_version(spark, path) == 1
    assert write_next(rows.limit(1), path) == 3
    assert read_latest(spark, path, rows.schema).count() == 1
