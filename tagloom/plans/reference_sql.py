"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant runs over views named after the tables (``tweet_records``, ``user_tag_sets``,
``triplet_groups``).  The tests run them in DuckDB over the same parquet files and compare
the rows with the Spark queries.  They are written independently of the Spark plans (for
example the latest version is a ranking window here, an aggregate in Spark).
"""

# Latest version per tweet id, as a ranking window.
LATEST = """
latest AS (
  SELECT id, timestamp_ms, text, user_id, user_name, followers_count, is_retweet, retweet_count, hashtags
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY timestamp_ms DESC, text DESC, user_id DESC, user_name DESC, followers_count DESC,
               is_retweet DESC, retweet_count DESC, hashtags DESC) AS rn
    FROM tweet_records)
  WHERE rn = 1)
"""

# Hashtag occurrences of the latest versions, with position and author.
OCCURRENCES = """
occ AS (
  SELECT id, user_id, is_retweet, timestamp_ms, retweet_count,
         CAST(generate_subscripts(hashtags, 1) - 1 AS INTEGER) AS pos, unnest(hashtags) AS hashtag
  FROM latest)
"""


def _fold(x: str) -> str:
    return f"replace(lower(replace(replace({x}, 'İ', 'i'), 'ı', 'i')), 'ς', 'σ')"


LATEST_TWEET_VERSIONS_SQL = f"WITH {LATEST} SELECT * FROM latest"

HASHTAG_OCCURRENCES_SQL = f"WITH {LATEST}, {OCCURRENCES} SELECT id, pos, hashtag, user_id, is_retweet FROM occ"

HASHTAG_COUNT_SQL = f"WITH {LATEST}, {OCCURRENCES} SELECT hashtag, count(*) AS n FROM occ GROUP BY hashtag"

TOP_HASHTAGS_SQL = f"""WITH {LATEST}, {OCCURRENCES},
counts AS (SELECT hashtag, count(*) AS n FROM occ GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM counts ORDER BY n DESC, hashtag LIMIT 10"""

TOP_HASHTAGS_AS_CODED_SQL = f"""WITH {LATEST}, {OCCURRENCES},
counts AS (SELECT hashtag, count(*) AS n FROM occ GROUP BY hashtag),
by_count AS (SELECT n, max(hashtag) AS hashtag FROM counts GROUP BY n)
SELECT CAST(row_number() OVER (ORDER BY n DESC) AS INTEGER) AS rank, hashtag, n
FROM by_count ORDER BY n DESC LIMIT 10"""

TWEET_VERSION_STATS_SQL = """
SELECT id, count(*) AS rows,
       count(DISTINCT (timestamp_ms, text, user_id, user_name, followers_count, is_retweet, retweet_count,
                       hashtags)) AS distinct_rows,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
       CAST(max(retweet_count) - min(retweet_count) AS INTEGER) AS retweet_gain,
       count(DISTINCT user_name) AS names
FROM tweet_records GROUP BY id"""

RENAMED_USERS_SQL = """
SELECT user_id, list_sort(list(DISTINCT user_name)) AS names, CAST(count(DISTINCT user_name) AS INTEGER) AS n_names,
       arg_min(user_name, (timestamp_ms, user_name)) AS first_name,
       arg_max(user_name, (timestamp_ms, user_name)) AS last_name
FROM tweet_records GROUP BY user_id HAVING count(DISTINCT user_name) >= 2"""

USER_ACTIVITY_SUMMARY_SQL = f"""WITH {LATEST}
SELECT user_id, count(*) AS tweets, count(*) FILTER (WHERE is_retweet) AS retweets,
       count(*) FILTER (WHERE len(hashtags) > 0) AS tagged, CAST(sum(len(hashtags)) AS BIGINT) AS occurrences,
       CAST(len(list_distinct(flatten(list(hashtags)))) AS BIGINT) AS distinct_tags,
       max(followers_count) AS max_followers,
       arg_max(user_name, (timestamp_ms, user_name)) AS latest_name
FROM latest GROUP BY user_id"""

TAGS_PER_TWEET_HISTOGRAM_SQL = f"""WITH {LATEST}
SELECT CAST(len(hashtags) AS INTEGER) AS n_tags, count(*) AS tweets, count(*) FILTER (WHERE is_retweet) AS retweets
FROM latest GROUP BY 1"""

HASHTAG_COUNTS_FOLDED_SQL = f"""WITH {LATEST}, {OCCURRENCES}
SELECT {_fold('hashtag')} AS tag, min(hashtag) AS spelling, count(*) AS n,
       CAST(count(DISTINCT hashtag) AS INTEGER) AS spellings
FROM occ GROUP BY 1"""

HASHTAG_SPELLING_GROUPS_SQL = f"""WITH {LATEST}, {OCCURRENCES},
s AS (SELECT {_fold('hashtag')} AS tag, hashtag AS spelling, count(*) AS n FROM occ GROUP BY 1, 2)
SELECT tag, spelling, n, n / sum(n) OVER (PARTITION BY tag) AS share
FROM s QUALIFY count(*) OVER (PARTITION BY tag) >= 2"""

HASHTAG_RETWEET_SPLIT_SQL = f"""WITH {LATEST}, {OCCURRENCES}
SELECT hashtag, count(*) FILTER (WHERE NOT is_retweet) AS original, count(*) FILTER (WHERE is_retweet) AS retweeted,
       count(*) AS n
FROM occ GROUP BY hashtag"""

DAILY_HASHTAG_COUNTS_SQL = f"""WITH {LATEST}, {OCCURRENCES}
SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, hashtag, count(*) AS n FROM occ GROUP BY 1, 2"""

HASHTAG_ADOPTION_BY_DAY_SQL = f"""WITH {LATEST}, {OCCURRENCES},
u AS (SELECT DISTINCT hashtag, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, user_id FROM occ WHERE hashtag IS NOT NULL),
days AS (SELECT hashtag, day, count(*) AS users FROM u GROUP BY 1, 2)
SELECT d.hashtag, d.day, d.users,
       d.users - (SELECT count(*) FROM u a WHERE a.hashtag = d.hashtag AND a.day = d.day AND EXISTS (
         SELECT 1 FROM u b WHERE b.hashtag = a.hashtag AND b.user_id = a.user_id AND b.day < a.day)) AS new_users,
       (SELECT count(DISTINCT user_id) FROM u a WHERE a.hashtag = d.hashtag AND a.day <= d.day) AS total_users
FROM days d"""

TOP_HASHTAGS_PER_DAY_SQL = f"""WITH {LATEST}, {OCCURRENCES},
d AS (SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, hashtag, count(*) AS n FROM occ GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM d QUALIFY rank <= 10"""

HASHTAG_FIRST_SEEN_SQL = """
WITH o AS (SELECT timestamp_ms, id, user_id, unnest(hashtags) AS hashtag FROM tweet_records)
SELECT hashtag, min(timestamp_ms) AS first_ms,
       arg_min(id, (timestamp_ms, id, user_id)) AS first_id,
       arg_min(user_id, (timestamp_ms, id, user_id)) AS first_user_id,
       max(timestamp_ms) AS last_ms
FROM o GROUP BY hashtag"""

RETWEET_REACH_BY_HASHTAG_SQL = f"""WITH {LATEST},
t AS (SELECT DISTINCT id, user_id, retweet_count, unnest(hashtags) AS hashtag FROM latest)
SELECT hashtag, count(*) AS tweets, sum(retweet_count) AS total_retweets, max(retweet_count) AS max_retweets,
       count(DISTINCT user_id) AS authors
FROM t GROUP BY hashtag"""

HASHTAG_AUTHOR_CONCENTRATION_SQL = f"""WITH {LATEST}, {OCCURRENCES},
a AS (SELECT hashtag, user_id, count(*) AS m FROM occ GROUP BY 1, 2)
SELECT hashtag, sum(m) AS n, count(*) AS authors, arg_max(user_id, (m, -user_id)) AS top_user_id,
       max(m) / sum(m) AS top_share
FROM a GROUP BY hashtag"""

USER_HASHTAG_SETS_SQL = f"""WITH {LATEST},
u AS (SELECT DISTINCT user_id, user_name FROM latest),
o AS (SELECT user_id, user_name, unnest(hashtags) AS hashtag FROM latest),
k AS (SELECT user_id, user_name, {_fold('hashtag')} AS key, min(hashtag) AS tag FROM o GROUP BY 1, 2, 3),
l AS (SELECT user_id, user_name, list(tag ORDER BY key) AS hashtags FROM k GROUP BY 1, 2)
SELECT u.user_id, u.user_name, coalesce(l.hashtags, []::VARCHAR[]) AS hashtags
FROM u LEFT JOIN l USING (user_id, user_name)"""

USER_HASHTAGS_FOLDED_SQL = f"""WITH {LATEST},
u AS (SELECT DISTINCT user_id, user_name FROM latest),
o AS (SELECT DISTINCT user_id, user_name, {_fold('unnest(hashtags)')} AS tag FROM latest),
l AS (SELECT user_id, user_name, list(tag ORDER BY tag) AS hashtags FROM o GROUP BY 1, 2)
SELECT u.user_id, u.user_name, coalesce(l.hashtags, []::VARCHAR[]) AS hashtags
FROM u LEFT JOIN l USING (user_id, user_name)"""

MERGE_USER_HASHTAG_SETS_SQL = f"""WITH {LATEST},
u AS (SELECT user_id, user_name FROM user_tag_sets UNION SELECT user_id, user_name FROM latest),
o AS (SELECT user_id, user_name, unnest(hashtags) AS hashtag FROM user_tag_sets
      UNION ALL SELECT user_id, user_name, unnest(hashtags) AS hashtag FROM latest),
k AS (SELECT user_id, user_name, {_fold('hashtag')} AS key, min(hashtag) AS tag FROM o GROUP BY 1, 2, 3),
l AS (SELECT user_id, user_name, list(tag ORDER BY key) AS hashtags FROM k GROUP BY 1, 2)
SELECT u.user_id, u.user_name, coalesce(l.hashtags, []::VARCHAR[]) AS hashtags
FROM u LEFT JOIN l USING (user_id, user_name)"""

# Distinct tag-user edges of the saved user sets.
EDGES = """
edges AS (SELECT DISTINCT unnest(hashtags) AS hashtag, user_id, user_name FROM user_tag_sets)
"""

POPULAR = """
popular AS (SELECT * FROM edges WHERE hashtag IN (SELECT hashtag FROM edges GROUP BY hashtag HAVING count(*) > 100))
"""

HASHTAG_USER_EDGES_SQL = f"WITH {EDGES} SELECT * FROM edges"

HASHTAG_USER_REACH_SQL = f"""WITH {EDGES}
SELECT hashtag, count(*) AS users, count(DISTINCT user_id) AS ids, count(*) > 100 AS popular
FROM edges GROUP BY hashtag"""

POPULAR_HASHTAG_EDGES_SQL = f"WITH {EDGES}, {POPULAR} SELECT * FROM popular"

POPULAR_HASHTAGS_BY_USER_SQL = f"""WITH {EDGES}, {POPULAR}
SELECT user_id, user_name, list(hashtag ORDER BY hashtag) AS hashtags FROM popular GROUP BY 1, 2"""

# Triplet-user rows as a three-way self-join of the popular edges.
TRIPLET_ROWS = """
trip AS (
  SELECT a.hashtag AS tag1, b.hashtag AS tag2, c.hashtag AS tag3, a.user_id, a.user_name
  FROM popular a
  JOIN popular b ON a.user_id = b.user_id AND a.user_name = b.user_name AND a.hashtag < b.hashtag
  JOIN popular c ON b.user_id = c.user_id AND b.user_name = c.user_name AND b.hashtag < c.hashtag)
"""

USER_HASHTAG_TRIPLETS_SQL = f"WITH {EDGES}, {POPULAR}, {TRIPLET_ROWS} SELECT * FROM trip"

_LABEL_KEY = _fold("'(' || user_name || ', ' || CAST(user_id AS VARCHAR) || ')'")

TRIPLET_USER_COUNTS_SQL = f"""WITH {EDGES}, {POPULAR}, {TRIPLET_ROWS}
SELECT tag1, tag2, tag3, count(DISTINCT {_LABEL_KEY}) AS n FROM trip GROUP BY 1, 2, 3"""

TOP_TRIPLETS_SQL = f"""WITH {EDGES}, {POPULAR}, {TRIPLET_ROWS},
c AS (SELECT tag1, tag2, tag3, count(DISTINCT {_LABEL_KEY}) AS n FROM trip GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag1, tag2, tag3) AS INTEGER) AS rank, tag1, tag2, tag3, n
FROM c ORDER BY rank LIMIT 10"""

HASHTAG_TRIPLET_GROUPS_SQL = f"""WITH {EDGES}, {POPULAR}, {TRIPLET_ROWS},
m AS (SELECT tag1, tag2, tag3, {_LABEL_KEY} AS key,
             arg_min({{'user_id': user_id, 'user_name': user_name}},
                     '(' || user_name || ', ' || CAST(user_id AS VARCHAR) || ')') AS u
      FROM trip GROUP BY 1, 2, 3, 4)
SELECT tag1, tag2, tag3, list(u ORDER BY key) AS users FROM m GROUP BY 1, 2, 3"""

HASHTAG_PAIR_USER_COUNTS_SQL = f"""WITH {EDGES}, {POPULAR}
SELECT a.hashtag AS tag1, b.hashtag AS tag2, count(*) AS n
FROM popular a JOIN popular b ON a.user_id = b.user_id AND a.user_name = b.user_name AND a.hashtag < b.hashtag
GROUP BY 1, 2"""

USER_SETS_AS_TEXT_SQL = """
SELECT '(' || user_name || ', ' || CAST(user_id AS VARCHAR) || ')' AS label, CAST(to_json(hashtags) AS VARCHAR) AS tags_json
FROM user_tag_sets"""

TRIPLET_GROUPS_AS_TEXT_SQL = """
SELECT '(' || tag1 || ', ' || tag2 || ', ' || tag3 || ')' AS triplet,
       CAST(to_json(list_transform(users, lambda u: '(' || u.user_name || ', ' || CAST(u.user_id AS VARCHAR) || ')'))
            AS VARCHAR) AS users_json
FROM triplet_groups"""

TRIPLET_SIZE_HISTOGRAM_SQL = """
SELECT CAST(len(users) AS INTEGER) AS size, count(*) AS triplets, CAST(sum(len(users)) AS BIGINT) AS users
FROM triplet_groups GROUP BY 1"""

TRIPLET_TOKEN_COUNTS_SQL = """
WITH j AS (
  SELECT CAST(to_json(list_transform(users, lambda u: '(' || u.user_name || ', ' || CAST(u.user_id AS VARCHAR) || ')'))
              AS VARCHAR) AS s
  FROM triplet_groups),
t AS (SELECT unnest(regexp_split_to_array(s, '[ \\t\\n\\r\\f]+')) AS token FROM j)
SELECT token, count(*) AS n FROM t WHERE token <> '' GROUP BY token"""

TOP_TRIPLETS_REPORT_SQL = f"""
WITH s AS (
  SELECT tag1, tag2, tag3,
         CAST(len(list_distinct(list_transform(users,
              lambda u: {_fold("'(' || u.user_name || ', ' || CAST(u.user_id AS VARCHAR) || ')'")}))) AS BIGINT) AS n
  FROM triplet_groups)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag1, tag2, tag3) AS INTEGER) AS rank, tag1, tag2, tag3, n
FROM s ORDER BY rank LIMIT 10"""

TWEET_HASHTAG_PAIRS_SQL = f"""WITH {LATEST},
t AS (SELECT DISTINCT id, user_id, is_retweet, unnest(hashtags) AS tag FROM latest)
SELECT a.tag AS tag1, b.tag AS tag2, count(*) AS tweets, count(DISTINCT a.user_id) AS authors,
       count(*) FILTER (WHERE a.is_retweet) AS retweets
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2"""

TWEET_LEVEL_TRIPLETS_SQL = f"""WITH {LATEST},
t AS (SELECT DISTINCT id, user_id, unnest(hashtags) AS tag FROM latest)
SELECT a.tag AS tag1, b.tag AS tag2, c.tag AS tag3, count(*) AS tweets, count(DISTINCT a.user_id) AS authors
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag JOIN t c ON b.id = c.id AND b.tag < c.tag
GROUP BY 1, 2, 3"""

HEAVY_TRIPLET_USERS_SQL = f"""WITH {EDGES}, {POPULAR},
p AS (SELECT user_id, user_name, count(*) AS popular FROM popular GROUP BY 1, 2 HAVING count(*) >= 3),
t AS (SELECT *, popular * (popular - 1) * (popular - 2) // 6 AS triplets FROM p),
sizes AS (SELECT user_id, user_name, max(len(hashtags)) AS tags FROM user_tag_sets GROUP BY 1, 2)
SELECT t.user_id, t.user_name, CAST(sizes.tags AS INTEGER) AS tags, CAST(t.popular AS INTEGER) AS popular,
       CAST(t.triplets AS BIGINT) AS triplets, t.triplets / sum(t.triplets) OVER () AS share
FROM t JOIN sizes USING (user_id, user_name)
ORDER BY triplets DESC, user_id, user_name LIMIT 100"""

POPULAR_TAG_THRESHOLD_SWEEP_SQL = f"""WITH {EDGES},
reach AS (SELECT hashtag, count(*) AS users FROM edges GROUP BY hashtag),
thresholds AS (SELECT unnest([10, 50, 100, 200, 500, 1000, 5000]) AS threshold),
per_user AS (
  SELECT th.threshold, e.user_id, e.user_name, count(*) AS p
  FROM thresholds th JOIN reach r ON r.users > th.threshold JOIN edges e ON e.hashtag = r.hashtag
  GROUP BY 1, 2, 3)
SELECT CAST(th.threshold AS INTEGER) AS threshold,
       (SELECT count(*) FROM reach WHERE users > th.threshold) AS popular_tags,
       coalesce((SELECT count(*) FROM per_user u WHERE u.threshold = th.threshold AND p >= 3), 0) AS users_3,
       CAST(coalesce((SELECT sum(p * (p - 1) * (p - 2) // 6) FROM per_user u
                      WHERE u.threshold = th.threshold AND p >= 3), 0) AS BIGINT) AS triplet_rows,
       CAST(coalesce((SELECT max(p) FROM per_user u WHERE u.threshold = th.threshold), 0) AS INTEGER) AS max_p
FROM thresholds th"""

STAGE_TABLE_CHECKS_SQL = f"""
WITH u AS (
  SELECT *, list_transform(hashtags, lambda t: {_fold('t')}) AS keys FROM user_tag_sets),
tr AS (
  SELECT *, list_transform(users,
         lambda x: {_fold("'(' || x.user_name || ', ' || CAST(x.user_id AS VARCHAR) || ')'")}) AS keys
  FROM triplet_groups)
SELECT * FROM (VALUES
  ('user_tag_sets', 'duplicate_user',
   (SELECT count(*) - count(DISTINCT (user_id, user_name)) FROM user_tag_sets)),
  ('user_tag_sets', 'fold_duplicate_tag', (SELECT count(*) FROM u WHERE len(list_distinct(keys)) < len(keys))),
  ('user_tag_sets', 'unordered_tags',
   (SELECT count(*) FROM u WHERE len(keys) > 1
      AND NOT list_bool_and(list_transform(range(2, len(keys) + 1), lambda i: keys[i] >= keys[i - 1])))),
  ('user_tag_sets', 'empty_list', (SELECT count(*) FROM user_tag_sets WHERE len(hashtags) = 0)),
  ('triplet_groups', 'unordered_triplet', (SELECT count(*) FROM triplet_groups WHERE NOT (tag1 < tag2 AND tag2 < tag3))),
  ('triplet_groups', 'duplicate_triplet', (SELECT count(*) - count(DISTINCT (tag1, tag2, tag3)) FROM triplet_groups)),
  ('triplet_groups', 'empty_users', (SELECT count(*) FROM triplet_groups WHERE len(users) = 0)),
  ('triplet_groups', 'fold_duplicate_user', (SELECT count(*) FROM tr WHERE len(list_distinct(keys)) < len(keys)))
) AS t(table_name, rule, violations)"""

CAPTURE_GAPS_SQL = """
WITH h AS (SELECT DISTINCT CAST(epoch_us(arrived_at) // 3600000000 AS BIGINT) AS h FROM tweet_lines),
g AS (SELECT h, lag(h) OVER (ORDER BY h) AS prev FROM h)
SELECT make_timestamp((prev + 1) * 3600000000) AS gap_start, make_timestamp(h * 3600000000) AS gap_end,
       h - prev - 1 AS hours
FROM g WHERE h - prev - 1 >= 1"""

HASHTAG_BURSTS_SQL = f"""WITH {LATEST}, {OCCURRENCES},
hourly AS (SELECT timestamp_ms // 3600000 AS h, hashtag, count(*) AS n FROM occ GROUP BY 1, 2),
scored AS (
  SELECT a.h, a.hashtag, a.n, coalesce(sum(b.n), 0) / 24.0 AS baseline
  FROM hourly a LEFT JOIN hourly b ON a.hashtag = b.hashtag AND b.h BETWEEN a.h - 24 AND a.h - 1
  GROUP BY 1, 2, 3)
SELECT make_timestamp(h * 3600000000) AS hour, hashtag, n, baseline, n / (baseline + 1) AS ratio
FROM scored WHERE n >= 5 AND n / (baseline + 1) >= 4.0 AND h >= (SELECT quantile_disc(timestamp_ms // 3600000, 0.001) + 24 FROM occ)"""


# Tweets at the time of their first capture, with the distinct tags of their latest version.
POSTS = """
posts AS (
  SELECT l.id, l.user_id, f.first_ms, list_distinct(l.hashtags) AS tags
  FROM latest l JOIN (SELECT id, min(timestamp_ms) AS first_ms FROM tweet_records GROUP BY id) f ON l.id = f.id),
tag_posts AS (SELECT id, user_id, first_ms, unnest(tags) AS tag FROM posts)
"""

COORDINATED_ACCOUNTS_SQL = f"""WITH {LATEST}, {POSTS},
matches AS (
  SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, a.id AS id_a, b.id AS id_b, a.tag
  FROM tag_posts a JOIN tag_posts b
    ON a.tag = b.tag AND a.user_id < b.user_id AND a.first_ms BETWEEN b.first_ms - 300000 AND b.first_ms + 300000)
SELECT user_id_a, user_id_b, count(DISTINCT id_a) AS tweets_a, count(DISTINCT id_b) AS tweets_b, count(DISTINCT tag) AS tags
FROM matches GROUP BY 1, 2 HAVING count(DISTINCT id_a) >= 2 AND count(DISTINCT id_b) >= 2"""

POSTING_SESSIONS_SQL = f"""WITH {LATEST}, {POSTS},
gaps AS (SELECT *, first_ms - lag(first_ms) OVER (PARTITION BY user_id ORDER BY first_ms, id) AS gap FROM posts),
numbered AS (
  SELECT *, count(*) FILTER (gap >= 1800000) OVER (PARTITION BY user_id ORDER BY first_ms, id ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps)
SELECT user_id, min(first_ms) AS start_ms, max(first_ms) AS end_ms, count(*) AS tweets,
       len(list_distinct(flatten(list(tags)))) AS tags
FROM numbered GROUP BY user_id, session"""

HASHTAG_CLUSTERING_SQL = f"""WITH {LATEST}, {POSTS},
links AS (SELECT DISTINCT a.tag, b.tag AS other FROM tag_posts a JOIN tag_posts b ON a.id = b.id AND a.tag <> b.tag),
degrees AS (SELECT tag, count(*) AS neighbours FROM links GROUP BY tag),
closed AS (
  SELECT a.tag, count(*) AS triangles FROM links a JOIN links b ON a.tag = b.tag AND a.other < b.other
  JOIN links c ON c.tag = a.other AND c.other = b.other GROUP BY a.tag)
SELECT t.tag AS hashtag, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM (SELECT DISTINCT tag FROM tag_posts) t LEFT JOIN degrees d ON t.tag = d.tag LEFT JOIN closed c ON t.tag = c.tag"""

HASHTAG_SEQUENCES_SQL = f"""WITH {LATEST}, {POSTS},
uses AS (SELECT user_id, tag, min(first_ms) AS at FROM tag_posts GROUP BY 1, 2),
common AS (SELECT * FROM uses WHERE tag IN (SELECT tag FROM uses GROUP BY tag HAVING count(*) >= 101)),
pairs AS (
  SELECT [a.tag, b.tag] AS tags, count(*) FILTER (a.at < b.at) AS accounts, count(*) AS holders
  FROM common a JOIN common b ON a.user_id = b.user_id AND a.tag <> b.tag GROUP BY 1),
triples AS (
  SELECT [a.tag, b.tag, c.tag] AS tags, count(*) FILTER (a.at < b.at AND b.at < c.at) AS accounts, count(*) AS holders
  FROM common a JOIN common b ON a.user_id = b.user_id AND a.tag <> b.tag
  JOIN common c ON a.user_id = c.user_id AND c.tag <> a.tag AND c.tag <> b.tag GROUP BY 1)
SELECT * FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples) WHERE accounts >= 101"""
