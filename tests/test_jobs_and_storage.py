"""End-to-end jobs, written tables, reports, key/value files and compaction."""

import os

import pytest

from tagloom import schemas
from tagloom.operators import hashtags, ingest
from tagloom.sources import keyvalue
from tagloom.sources.tables import read_named, read_table, write_table


def test_sequence_file_round_trip_is_lossless(spark, data_root, scratch):
    # Made-up names with the characters that make label parsing hard.
    rows = [(1, "Ann, 5", ["a", "b"]), (2, "(x), y", []), (3, ' q"\\ ', ["ß", "é\t"]), (4, "", ["z"])]
    frame = spark.createDataFrame(rows, schemas.USER_HASHTAGS)
    sets = frame.unionByName(read_named(spark, f"{data_root}/odd", "user_tag_sets"))
    keyvalue.write_sequence_file(keyvalue.user_sets_to_records(sets), f"{scratch}/kv")
    back = keyvalue.records_to_user_sets(keyvalue.read_sequence_file(spark, f"{scratch}/kv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sets.collect()))


def test_stage_write_and_read_keep_rows(spark, data_root, scratch):
    sets = read_named(spark, f"{data_root}/sf0.001", "user_tag_sets")
    write_table(sets, f"{scratch}/u")
    assert sorted(map(tuple, read_table(spark, f"{scratch}/u", schemas.USER_HASHTAGS).collect())) == \
        sorted(map(tuple, sets.collect()))


def test_raw_text_files_are_read_line_by_line(spark, scratch):
    import gzip

    from tagloom.sources.tables import read_raw_lines

    # Made-up capture lines, one plain file and one compressed file.
    plain = ['{"id":1,"timestamp_ms":5,"text":"a","user":{"id":2,"name":"n","followers_count":1},"retweet_count":0}',
             "not json"]
    packed = ['{"id":3,"timestamp_ms":6,"text":"b","user":{"id":2,"name":"n","followers_count":1},"retweet_count":0}']
    os.makedirs(f"{scratch}/raw")
    with open(f"{scratch}/raw/a.jsonl", "w") as handle:
        handle.write("\n".join(plain) + "\n")
    with gzip.open(f"{scratch}/raw/b.jsonl.gz", "wt") as handle:
        handle.write("\n".join(packed) + "\n")
    lines = read_raw_lines(spark, f"{scratch}/raw")
    assert sorted(r.line for r in lines.collect()) == sorted(plain + packed)
    assert sorted(r.id for r in ingest.clean_tweets(lines).collect()) == [1, 3]


def test_command_line_jobs(spark, data_root, scratch, capsys):
    from tagloom.plans import cli

    folder = f"{data_root}/sf0.001"
    os.makedirs(f"{scratch}/raw")
    # Capture lines of the small table written out as a JSON-lines text file.
    with open(f"{scratch}/raw/capture.jsonl", "w") as handle:
        handle.write("\n".join(r.line for r in read_named(spark, folder, "tweet_lines").collect()) + "\n")
    cli.main(["clean", f"{scratch}/raw", f"{scratch}/tweets", "--text"])
    assert "valid" in capsys.readouterr().out
    cli.main(["count", f"{scratch}/tweets", f"{scratch}/report"])
    cli.main(["top", f"{scratch}/tweets", f"{scratch}/counts", f"{scratch}/top", "--k", "3"])
    cleaned = ingest.clean_tweets(read_named(spark, folder, "tweet_lines"))
    assert read_table(spark, f"{scratch}/tweets", schemas.TWEETS).count() == cleaned.count()
    assert spark.read.text(f"{scratch}/top").count() == 3
    assert spark.read.text(f"{scratch}/report").count() == hashtags.hashtag_counts(cleaned).count()
