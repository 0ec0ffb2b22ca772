"""Hadoop SequenceFiles of text keys and text or integer values, the format of the original batch jobs.

Stage tables travel between those jobs as key/value records: a user label such as
``(Ann, 10)`` with a JSON tag list, a triplet label with a JSON list of user labels, or a tag with
its count as a 32-bit integer.
Writing and reading such files goes through Spark's Hadoop key/value file support on the RDD
API, the one place this package leaves the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.functions import decode_list, encode_list, user_label

_TEXT, _INT = "org.apache.hadoop.io.Text", "org.apache.hadoop.io.IntWritable"
_COUNTS = T.StructType([T.StructField("key", T.StringType()), T.StructField("n", T.IntegerType())])
_KV = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def _write(records: DataFrame, path: str, value_class: str) -> None:
    records.rdd.map(tuple).saveAsHadoopFile(
        path, "org.apache.hadoop.mapred.SequenceFileOutputFormat", keyClass=_TEXT, valueClass=value_class)


def write_count_file(df: DataFrame, path: str, key: str, count: str) -> None:
    """Save counts as a SequenceFile of (Text, IntWritable); a count beyond 32 bits is an error."""
    n = F.when(F.col(count) < 2 ** 31, F.col(count)).otherwise(
        F.raise_error(F.concat(F.lit("count too large for the file format: "), F.col(count).cast("string"))))
    _write(df.select(key, n.cast("int")), path, _INT)


def read_count_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a SequenceFile of (Text, IntWritable) records into columns ``key, n``."""
    return spark.createDataFrame(spark.sparkContext.sequenceFile(path, _TEXT, _INT), _COUNTS)


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Save two string columns as a SequenceFile of (Text, Text); fails if ``path`` exists."""
    _write(df.select(key, value), path, _TEXT)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a SequenceFile of (Text, Text) records into ``key``, ``value`` string columns."""
    rdd = spark.sparkContext.sequenceFile(path, _TEXT, _TEXT)
    return spark.createDataFrame(rdd, _KV)


def user_sets_to_records(user_sets: DataFrame) -> DataFrame:
    """User hashtag sets as key/value records: user label, JSON tag list."""
    return user_sets.select(user_label("user_name", "user_id").alias("key"), encode_list("hashtags").alias("value"))


def parsed_user(label: Column) -> Column:
    """The user of a label, as a struct of ``user_id`` and ``user_name``.

    The id is the decimal digits after the last ``", "`` of the label, before the closing
    parenthesis; the name is everything between the opening parenthesis and that separator,
    so names holding commas, parentheses or quotes come back intact.
    """
    inner = label.substr(F.lit(2), F.length(label) - 2)
    cut = F.length(inner) - F.locate(" ,", F.reverse(inner))  # 1-based position just before ", "
    return F.struct(inner.substr(cut + 2, F.length(inner)).cast("bigint").alias("user_id"),
                    inner.substr(F.lit(1), cut - 1).alias("user_name"))


def records_to_user_sets(records: DataFrame) -> DataFrame:
    """Inverse of :func:`user_sets_to_records`."""
    return records.select(parsed_user(F.col("key")).alias("user"), decode_list("value").alias("hashtags")).select(
        "user.user_id", "user.user_name", "hashtags")


def imported_results(spark: SparkSession, root: str) -> DataFrame:
    """The result files below ``root`` as one table: ``table_name, key, tags, users, n``.

    ``hashtag_counts`` and ``token_counts`` hold counts, ``hashtag_users`` one user per record and
    ``triplet_users`` a list of users.  ``tags`` are the tags of a triplet label, null where a tag
    holds the separator and the label can't be split for certain.
    """
    tags = F.split(F.col("key").substr(F.lit(2), F.length("key") - 2), ", ", -1)
    no_tags, no_users = F.lit(None).cast("array<string>"), F.lit(None).cast("array<struct<user_id:bigint,user_name:string>>")
    no_count = F.lit(None).cast("int")

    def part(name: str, records: DataFrame, tags: Column, users: Column, n: Column) -> DataFrame:
        return records.select(F.lit(name).alias("table_name"), "key", tags.alias("tags"), users.alias("users"), n.alias("n"))

    edges, groups = (read_sequence_file(spark, f"{root}/{name}") for name in ("hashtag_users", "triplet_users"))
    parts = [part(name, read_count_file(spark, f"{root}/{name}"), no_tags, no_users, F.col("n"))
             for name in ("hashtag_counts", "token_counts")]
    parts.append(part("hashtag_users", edges, no_tags, F.array(parsed_user(F.col("value"))), no_count))
    parts.append(part("triplet_users", groups, F.when(F.size(tags) == 3, tags),
                      F.transform(decode_list("value"), parsed_user), no_count))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
