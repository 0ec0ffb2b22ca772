"""Capture-health reports, top posters and daily active users against plain-Python brute force."""

import json
from collections import defaultdict

import pytest

import strict_json_reference as reference
from tagloom import schemas
from tagloom.operators import ingest, sketches
from tagloom.operators.versions import latest_versions
from tagloom.plans import queries
from tagloom.sources.tables import read_named


@pytest.fixture(scope="module")
def raw(spark, data_root):
    folder = f"{data_root}/odd"
    rows = read_named(spark, folder, "tweet_lines").collect()
    parsed = [(r, reference.parse_line(r.line)) for r in rows]
    return folder, parsed


def millis(ts):
    return int(ts.timestamp() * 1_000_000) // 1000


def test_file_inventory(spark, raw):
    folder, parsed = raw
    expected = {}
    for r, p in parsed:
        e = expected.setdefault(r.source_file, [0, 0, 0, None, None, None])
        e[0] += 1
        e[1] += len(r.line.encode("utf-8")) + 1
        e[3] = r.arrived_at if e[3] is None else max(e[3], r.arrived_at)
        if p["reason"] is None:
            e[2] += 1
            ts = p["timestamp_ms"]
            e[4] = ts if e[4] is None else min(e[4], ts)
            e[5] = ts if e[5] is None else max(e[5], ts)
    got = {r.source_file: [r.lines, r.bytes, r.valid, r.arrived_at, r.min_ts_ms, r.max_ts_ms]
           for r in queries.capture_file_inventory(spark, folder).collect()}
    assert got == expected


def test_late_lines(spark, raw):
    folder, parsed = raw
    expected = {(r.source_file, r.line_offset): millis(r.arrived_at) - p["timestamp_ms"]
                for r, p in parsed if p["reason"] is None and millis(r.arrived_at) - p["timestamp_ms"] > 3_600_000}
    got = {(r.source_file, r.line_offset): r.lag_ms for r in queries.late_line_report(spark, folder).collect()}
    assert got == expected and got


def test_duplicate_lines(spark, raw):
    folder, parsed = raw
    groups = defaultdict(list)
    for r, _ in parsed:
        groups[r.line].append(r)
    expected = {line: (len(rs), len({r.source_file for r in rs}), min(r.arrived_at for r in rs),
                       max(r.arrived_at for r in rs)) for line, rs in groups.items() if len(rs) >= 2}
    got = {r.line: (r.copies, r.files, r.first_arrival, r.last_arrival)
           for r in queries.duplicate_line_report(spark, folder).collect()}
    assert got == expected and got


def test_hourly_volume(spark, raw):
    folder, parsed = raw
    hours = defaultdict(list)
    for r, p in parsed:
        if p["reason"] is None:
            hours[p["timestamp_ms"] // 3_600_000].append((r, p))
    expected = {h: (len(v), len({p["id"] for _, p in v}), sum(1 for _, p in v if p["is_retweet"]),
                    len(v) - len({r.line for r, _ in v})) for h, v in hours.items()}
    got = {millis(r.hour) // 3_600_000: (r.lines, r.tweets, r.retweet_lines, r.copies)
           for r in queries.hourly_tweet_volume(spark, folder).collect()}
    assert got == expected


def test_daily_active_users_within_error(spark, data_root):
    tweets = latest_versions(read_named(spark, f"{data_root}/sf0.01", "tweet_records"))
    exact = defaultdict(set)
    for r in tweets.collect():
        exact[r.timestamp_ms // 86_400_000].add(r.user_id)
    got = {r.day.toordinal(): r.users_est for r in sketches.approx_daily_active_users(tweets).collect()}
    epoch = 719163  # ordinal of 1970-01-01
    assert {d - epoch for d in got} == set(exact)
    errors = sorted(abs(got[d + epoch] - len(u)) / len(u) for d, u in exact.items())
    assert errors[int(0.95 * len(errors)) - 1] <= 0.05 and errors[-1] <= 0.15


def test_capture_gaps(spark, raw):
    folder, parsed = raw
    hours = sorted({millis(r.arrived_at) // 3_600_000 for r, _ in parsed})
    expected = {(a + 1, b, b - a - 1) for a, b in zip(hours, hours[1:]) if b - a - 1 >= 1}
    got = {(millis(r.gap_start) // 3_600_000, millis(r.gap_end) // 3_600_000, r.hours)
           for r in queries.capture_gaps(spark, folder).collect()}
    assert got == expected


def test_retweeted_accounts(spark):
    # Made-up capture lines: (tweet id, author, time, retweeted status).
    tweets = [(1, 5, 100, {"user": {"id": 9}}), (1, 5, 300, {"user": {"id": "9"}}), (2, 5, 200, {"user": {"id": 9.0}}),
              (3, 6, 50, {"user": {"id": 9}}), (4, 6, 10, {"user": {"id": 6}}), (5, 6, 10, {"user": "9"}),
              (6, 6, 10, {}), (7, 6, 10, "text"), (8, 6, 10, None), (None, 6, 10, {"user": {"id": 9}})]
    lines = [json.dumps({"id": i, "timestamp_ms": ms, "text": "t", "retweet_count": 0, "retweeted_status": status,
                         "user": {"id": author, "name": "n", "followers_count": 1}}) for i, author, ms, status in tweets]
    frame = spark.createDataFrame([("f", k, line, None) for k, line in enumerate([*lines, lines[0], "{"])], schemas.TWEET_LINES)
    assert sorted(map(tuple, ingest.retweeted_accounts(frame).collect())) == [(6, 1, 1, 10, 10), (9, 3, 2, 50, 300)]
