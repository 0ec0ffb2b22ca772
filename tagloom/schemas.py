"""Fixed schemas of the tables the jobs read and write.  Nothing is ever inferred."""

from pyspark.sql import types as T

TWEET_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TWEETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

TWEET_COLUMNS = [f.name for f in TWEETS.fields]

HASHTAG_COUNTS = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("n", T.LongType()),
])

USER_HASHTAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

HASHTAG_USERS = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
])

USER_REF = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
])

TRIPLET_USERS = T.StructType([
    T.StructField("tag1", T.StringType()),
    T.StructField("tag2", T.StringType()),
    T.StructField("tag3", T.StringType()),
    T.StructField("users", T.ArrayType(USER_REF)),
])

TOKEN_COUNTS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("n", T.LongType()),
])

TRIPLET_COUNTS = T.StructType([
    T.StructField("tag1", T.StringType()),
    T.StructField("tag2", T.StringType()),
    T.StructField("tag3", T.StringType()),
    T.StructField("n", T.LongType()),
])

REJECTED_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
