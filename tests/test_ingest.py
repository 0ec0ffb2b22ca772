"""Raw-line parsing, validation, quarantine and de-duplication."""

import datetime

import pytest

import strict_json_reference as reference
from tagloom import schemas
from tagloom.operators import hashtags, ingest, versions
from tagloom.sources.tables import read_named

# Made-up capture lines for the test, including broken and partial ones.
TEN_LINES = [
    '{"id":1,"timestamp_ms":"1000","text":"old","user":{"id":10,"name":"Ann","followers_count":5},"retweet_count":0,"entities":{"hashtags":[{"text":"stale"}]}}',
    '{"id":1,"timestamp_ms":"2000","text":"new","user":{"id":10,"name":"Ann","followers_count":6},"retweet_count":1,"entities":{"hashtags":[{"text":"a"},{"text":"b"},{"text":"c"},{"text":"a"}]}}',
    '{"id":2,"timestamp_ms":3000,"text":"rt","user":{"id":20,"name":"Bo Li","followers_count":0},"retweet_count":0,"retweeted_status":{},"entities":{"hashtags":[{"text":"d"},{"text":"c"},{"text":"b"},{"text":"a"}]}}',
    '{"id":3,"timestamp_ms":"4000","text":"plain","user":{"id":30,"name":"Cy","followers_count":1},"retweet_count":0,"retweeted_status":null}',
    '{"id":4,"timestamp_ms":"5000","text":"mixed","entities":{"hashtags":[{"text":"A"},7,{"x":1},{"text":"a"}]},"retweeted_status":"yes","user":{"id":10,"name":"Annie","followers_count":6},"retweet_count":0}',
    '{"id":1234567890123456789,"timestamp_ms":"6000","text":"big","user":{"id":30,"name":"Cy","followers_count":"2"},"retweet_count":1.9,"entities":{"hashtags":"x"}}',
    '{"delete":{"status":{"id":2}}}',
    '{"id":5,"timestamp_ms":"7000","text":"no count","user":{"id":40,"name":"Di","followers_count":1}}',
    '{"id":6,"timestamp_ms":"soon","text":"bad time","user":{"id":40,"name":"Di","followers_count":1},"retweet_count":0}',
    '{"id":7,"timestamp_ms":"8000","text":"cut","user":{"id":40,"name":"Di","followers_count":1},"retweet_count":0,"entities":{"hash',
]

# Made-up edge cases: strictness, numeric forms and padding.
EDGE_LINES = [
    '{"id":8,"timestamp_ms":1,"text":"t","user":{"id":1,"name":"n","followers_count":1},"retweet_count":0} trailing',
    '{"id":9,"timestamp_ms":1,"text":"t","user":{"id":1,"name":"n","followers_count":1},"retweet_count":0}]',
    '{"id":10,"id":10,"timestamp_ms":1,"text":"t","user":{"id":1,"name":"n","followers_count":1},"retweet_count":0}',
    "{'id':11,'timestamp_ms':1,'text':'t','user':{'id':1,'name':'n','followers_count':1},'retweet_count':0}",
    '  \t{"id":"12","timestamp_ms":"+5","text":"t","user":{"id":1,"name":"n","followers_count":2147483647},"retweet_count":3.0}\x0b ',
    '{"id":13,"timestamp_ms":1,"text":"t","user":{"id":1,"name":"n","followers_count":2147483648},"retweet_count":0}',
    '{"id":14,"timestamp_ms":-1,"text":"t","user":{"id":1,"name":"n","followers_count":1},"retweet_count":0}',
    '{"id":15,"timestamp_ms":1,"text":"t","user":{"id":1,"name":"n","followers_count":1},"retweet_count":true}',
    '{"id":16,"timestamp_ms":"1.7e12","text":"t","user":{"id":1,"name":"n","followers_count":1},"retweet_count":0}',
    '{"id":17,"timestamp_ms":1.7e12,"text":null,"user":{"id":1,"name":"n","followers_count":1},"retweet_count":0}',
    '{"id":18,"timestamp_ms":1,"text":"t","user":"someone","retweet_count":0}',
    '{"id":19,"timestamp_ms":1,"text":"t","user":{"id":1,"name":"n","followers_count":1},"retweet_count":0,"entities":{"hashtags":[{"text":"x","text":"y"}]}}',
    '{"id":20,"timestamp_ms":1,"text":"t","user":{"id":1,"name":"n","followers_count":1},"retweet_count":0,"entities":{"hashtags":[{"text":null},{"text":"ok"},{"text":5}]}}',
    '{"id":" 21","timestamp_ms":1,"text":"t","user":{"id":1,"name":"n","followers_count":1},"retweet_count":0}',
    "",
    "<html><body>502</body></html>",
    '[{"id":22}]',
]


def lines_frame(spark, lines):
    arrived = datetime.datetime(2026, 3, 2, 0, 0)
    rows = [("f.jsonl", i, line, arrived) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.TWEET_LINES)


def test_ten_lines_end_to_end(spark):
    lines = lines_frame(spark, TEN_LINES)
    rejected = {r.line_offset: r.reason for r in ingest.rejected_tweet_lines(lines).collect()}
    assert rejected == {6: "id", 7: "retweet_count", 8: "timestamp_ms", 9: "not_json"}
    tweets = {r.id: r for r in ingest.clean_tweets(lines).collect()}
    assert sorted(tweets) == [1, 2, 3, 4, 1234567890123456789]
    assert tweets[1].text == "new" and tweets[1].hashtags == ["a", "b", "c", "a"]
    assert tweets[2].is_retweet and not tweets[3].is_retweet and not tweets[4].is_retweet
    assert tweets[4].hashtags == ["A", "a"]
    big = tweets[1234567890123456789]
    assert (big.followers_count, big.retweet_count, big.hashtags) == (2, 1, [])
    counts = {r.hashtag: r.n for r in hashtags.hashtag_counts(ingest.clean_tweets(lines)).collect()}
    assert counts == {"A": 1, "a": 4, "b": 2, "c": 2, "d": 1}


def test_edge_lines_follow_the_strict_rules(spark):
    lines = lines_frame(spark, EDGE_LINES)
    got = {r.line_offset: r.asDict() for r in ingest.classify_lines(lines, ["line_offset", "line"]).collect()}
    for offset, line in enumerate(EDGE_LINES):
        expected = reference.parse_line(line)
        row = got[offset]
        assert {k: row[k] for k in expected} == expected, line
    assert got[0]["reason"] == "not_json" and got[1]["reason"] == "not_json" and got[2]["reason"] == "not_json"
    assert got[4]["reason"] is None and got[4]["timestamp_ms"] == 5 and got[4]["retweet_count"] == 3
    assert got[12]["hashtags"] == ["ok"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parser_matches_plain_python_statement(spark, data_root, scale):
    lines = read_named(spark, f"{data_root}/{scale}", "tweet_lines")
    rows = ingest.classify_lines(lines, ["source_file", "line_offset", "line"]).collect()
    assert len(rows) == lines.count()
    for row in rows:
        expected = reference.parse_line(row.line)
        assert {k: row[k] for k in expected} == expected, row.line[:200]


def test_valid_and_rejected_partition_the_input(spark, data_root):
    lines = read_named(spark, f"{data_root}/odd", "tweet_lines")
    valid = ingest.valid_tweet_rows(lines).count()
    rejected = ingest.rejected_tweet_lines(lines).count()
    summary = {r.outcome: r.lines for r in ingest.rejection_summary(lines).collect()}
    assert valid + rejected == lines.count() == sum(summary.values())
    assert summary["valid"] == valid


def test_latest_version_is_idempotent_and_order_free(spark, data_root):
    records = read_named(spark, f"{data_root}/odd", "tweet_records")
    once = versions.latest_versions(records)
    twice = versions.latest_versions(once)
    shuffled = versions.latest_versions(records.repartition(7).orderBy("text"))
    key = sorted(map(tuple, once.collect()))
    assert key == sorted(map(tuple, twice.collect())) == sorted(map(tuple, shuffled.collect()))
    assert once.count() == records.select("id").distinct().count()


def test_plan_parses_each_line_once_and_reads_only_the_line(spark, data_root):
    lines = read_named(spark, f"{data_root}/sf0.001", "tweet_lines")
    plan = ingest.clean_tweets(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate inline") == 1
    assert "ReadSchema: struct<line:string>" in ingest.clean_tweets(lines)._jdf.queryExecution().toString() \
        or "struct<line:string>" in plan
