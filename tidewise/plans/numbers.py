"""Jobs over the two number feeds (``number_feed``: seq, feed, event_time, value).

``seq`` is arrival order across both feeds. Running aggregates are segmented
by blocks of ``SEQ_BLOCK`` sequence numbers so that no stage runs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers
from ..functions.time import value_bucket
from ..operators import aggregates, joins, rows, running, sets
from ..sources import read_table

# Rows per block of the segmented running aggregates (bounded work per task).
SEQ_BLOCK = 1 << 20


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_feed")


def _left(df: DataFrame) -> DataFrame:
    return df.where(F.col("feed") == "left")


def _right(df: DataFrame) -> DataFrame:
    return df.where(F.col("feed") == "right")


def digit_four_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers whose decimal text contains the digit 4."""
    df = _feed(spark, data_dir)
    return rows.filter_rows(df, numbers.digits_contain("value", "4")).select("seq", "feed", "value")


DIGIT_FOUR_FILTER_SQL = """
SELECT seq, feed, value FROM number_feed
WHERE value IS NOT NULL AND contains(CAST(value AS VARCHAR), '4')
"""


def square_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value with its square and cube as exact 64-bit integers."""
    df = _feed(spark, data_dir)
    return rows.map_project(df, square=numbers.power("value", 2),
                            cube=numbers.power("value", 3)).select("seq", "value", "square", "cube")


SQUARE_MAP_SQL = """
SELECT seq, value, CAST(value AS BIGINT) * value AS square,
       CAST(value AS BIGINT) * value * value AS cube
FROM number_feed
"""


def divisibility_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags div2, div3, div5 for the divisors of each value."""
    df = _feed(spark, data_dir)
    return rows.divisibility_tags(df, "value").select("seq", "value", "tags")


DIVISIBILITY_TAGS_SQL = """
SELECT seq, value,
       list_filter([CASE WHEN value % 2 = 0 THEN 'div2' END,
                    CASE WHEN value % 3 = 0 THEN 'div3' END,
                    CASE WHEN value % 5 = 0 THEN 'div5' END], lambda x: x IS NOT NULL) AS tags
FROM number_feed
"""


def divisibility_routes(df: DataFrame) -> dict[str, DataFrame]:
    """Route ``div3_or_div5`` (squared) and ``div2`` (cubed); a row may take both."""
    tagged = rows.divisibility_tags(df, "value")
    return rows.route_rows(tagged, {
        "div3_or_div5": (rows.has_tag("div3", "div5"),
                         numbers.power("value", 2)),
        "div2": (rows.has_tag("div2"), numbers.power("value", 3)),
    }, keep=["seq", "value"])


def divisibility_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both routes of ``divisibility_routes`` as one table keyed by (seq, route)."""
    routes = divisibility_routes(_feed(spark, data_dir))
    return sets.union_streams(*routes.values()).select("seq", "route", "value", "result")


DIVISIBILITY_ROUTING_SQL = """
SELECT seq, 'div3_or_div5' AS route, value, CAST(value AS BIGINT) * value AS result
FROM number_feed WHERE value % 3 = 0 OR value % 5 = 0
UNION ALL
SELECT seq, 'div2', value, CAST(value AS BIGINT) * value * value FROM number_feed WHERE value % 2 = 0
"""


def global_running_square_sum(spark: SparkSession, data_dir: str,
                              block: int = SEQ_BLOCK) -> DataFrame:
    """Running sum of squares over both feeds in seq order."""
    df = _feed(spark, data_dir).withColumn("sq", numbers.power("value", 2))
    out = running.global_running_total(df, "sq", order=["seq"], bucket=value_bucket("seq", block),
                                       out="running_sum")
    return out.select("seq", "running_sum")


GLOBAL_RUNNING_SQUARE_SUM_SQL = """
SELECT seq, CAST(sum(coalesce(CAST(value AS BIGINT) * value, 0))
                 OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS running_sum
FROM number_feed
"""


def feed_running_sum(spark: SparkSession, data_dir: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Running sum of values per feed in seq order."""
    df = _feed(spark, data_dir).withColumn("v", numbers.as_long("value"))
    out = running.running_sum(df, "v", keys=["feed"], order=["seq"],
                              bucket=value_bucket("seq", block))
    return out.select("seq", "feed", "running_sum")


FEED_RUNNING_SUM_SQL = """
SELECT seq, feed, CAST(sum(coalesce(value, 0))
                       OVER (PARTITION BY feed ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS running_sum
FROM number_feed
"""


def window_join_sum(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Left and right numbers of equal value in the same window, with their sum."""
    df = _feed(spark, data_dir).where(F.col("value").isNotNull())
    left = _left(df).select(F.col("seq").alias("left_seq"), "value", F.col("event_time").alias("lt"))
    right = _right(df).select(F.col("seq").alias("right_seq"), "value",
                              F.col("event_time").alias("rt"))
    joined = joins.window_join(left, right, ["value"], "lt", "rt", size)
    return joined.select("window_end", "left_seq", "right_seq", "value",
                         (numbers.as_long("value") * 2).alias("total"))


WINDOW_JOIN_SUM_SQL = """
WITH l AS (SELECT seq, value, epoch_us(event_time) // 60000000 AS w FROM number_feed
           WHERE feed = 'left' AND value IS NOT NULL),
     r AS (SELECT seq, value, epoch_us(event_time) // 60000000 AS w FROM number_feed
           WHERE feed = 'right' AND value IS NOT NULL)
SELECT make_timestamp((l.w + 1) * 60000000) AS window_end, l.seq AS left_seq, r.seq AS right_seq,
       l.value, CAST(l.value AS BIGINT) + r.value AS total
FROM l JOIN r ON l.w = r.w AND l.value = r.value
"""


def zip_alignment(spark: SparkSession, data_dir: str, block: int = SEQ_BLOCK) -> DataFrame:
    """The n-th left number paired with the n-th right number in seq order."""
    df = _feed(spark, data_dir)
    left = _left(df).select(F.col("seq").alias("left_seq"), F.col("value").alias("left_value"))
    right = _right(df).select(F.col("seq").alias("right_seq"), F.col("value").alias("right_value"))
    return joins.zip_join(left, right, "left_seq", "right_seq", block).select("pos", "left_seq", "left_value", "right_seq", "right_value")


ZIP_ALIGNMENT_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY seq) AS pos, seq, value FROM number_feed
           WHERE feed = 'left'),
     r AS (SELECT row_number() OVER (ORDER BY seq) AS pos, seq, value FROM number_feed
           WHERE feed = 'right')
SELECT CAST(l.pos AS BIGINT) AS pos, l.seq AS left_seq, l.value AS left_value,
       r.seq AS right_seq, r.value AS right_value
FROM l JOIN r USING (pos)
"""


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left and right feeds merged by column name, every row kept."""
    df = _feed(spark, data_dir)
    return sets.union_streams(_left(df), _right(df)).select("seq", "feed", "event_time", "value")


FEED_UNION_SQL = """
SELECT seq, feed, event_time, value FROM number_feed WHERE feed = 'left'
UNION ALL
SELECT seq, feed, event_time, value FROM number_feed WHERE feed = 'right'
"""


def connect_numbering(spark: SparkSession, data_dir: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Both feeds mapped to (side, seq, value) and numbered 1..N by one shared counter."""
    df = _feed(spark, data_dir)
    out = sets.connect_streams(
        _left(df), _right(df),
        lambda d: d.select(F.lit("left").alias("side"), "seq", "value"),
        lambda d: d.select(F.lit("right").alias("side"), "seq", "value"),
        order="seq", bucket=value_bucket("seq", block), counter="n")
    return out.select("side", "seq", "value", "n")


CONNECT_NUMBERING_SQL = """
SELECT feed AS side, seq, value, CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS n
FROM number_feed WHERE feed IN ('left', 'right')
"""


def value_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per character of each value's decimal text."""
    df = _feed(spark, data_dir)
    return rows.explode_chars(df, "value", ["seq"]).select("seq", F.col("pos").cast("int"), "ch")


VALUE_CHARACTERS_SQL = """
SELECT seq, CAST(generate_subscripts(string_split(CAST(value AS VARCHAR), ''), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(CAST(value AS VARCHAR), '')) AS ch
FROM number_feed WHERE value IS NOT NULL
"""


def window_value_listing(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Every value of each window, in seq order, as ``"v1 v2 ... "`` (``null`` for a null value)."""
    df = _feed(spark, data_dir)
    text = F.coalesce(F.col("value").cast("string"), F.lit("null"))
    return aggregates.window_contents(df, "event_time", size, text, "seq")


WINDOW_VALUE_LISTING_SQL = """
SELECT make_timestamp((epoch_us(event_time) // 60000000 + 1) * 60000000) AS window_end,
       string_agg(coalesce(CAST(value AS VARCHAR), 'null') || ' ', '' ORDER BY seq) AS contents
FROM number_feed GROUP BY 1
"""


def labelled_text(df: DataFrame) -> DataFrame:
    """``>>> feed - value`` per row."""
    from ..sources.sinks import labelled_lines
    return df.select("seq", labelled_lines(df, "feed", "value").alias("line"))


def labelled_text_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number as one labelled text line; ``write_labelled_text`` writes them out."""
    return labelled_text(_feed(spark, data_dir))


def write_labelled_text(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the labelled lines of all numbers into a text folder, one line per row."""
    from ..sources.sinks import sink_text
    return sink_text(labelled_text_output(spark, data_dir), "line", out_path)


LABELLED_TEXT_OUTPUT_SQL = """
SELECT seq, '>>> ' || feed || ' - ' || coalesce(CAST(value AS VARCHAR), 'null') AS line
FROM number_feed
"""
