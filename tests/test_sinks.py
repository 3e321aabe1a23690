import os
import tempfile

from pyspark.sql import functions as F

from tidewise.plans import numbers, taxi, text
from tidewise.sources import sinks
from tidewise.sources.tables import scan_lines

from .conftest import assert_same_rows, rows_of_spark, sf_dir


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="tidewise-sink-"), name)


def test_labelled_text_round_trip(spark):
    d = sf_dir("sf0.01")
    out = numbers.write_labelled_text(spark, d, _fresh("labels"))
    back = sorted(r.line for r in scan_lines(spark, out).collect())
    want = sorted(r.line for r in numbers.labelled_text_output(spark, d).collect())
    assert back == want and back[0].startswith(">>> ")


def test_topic_records_round_trip(spark):
    d = sf_dir("sf0.01")
    lines = text.line_topic_publish(spark, d)
    out = _fresh("topic")
    sinks.sink_topic(lines, "key", "value", out, topic="lines")
    back = spark.read.parquet(out)
    assert back.columns == ["topic", "key", "value"]
    assert_same_rows(rows_of_spark(back.select("key", "value")),
                     rows_of_spark(lines.select("key", "value")))


def test_quarantine_splits_every_row_once(spark):
    d = sf_dir("odd")
    valid, rejected = taxi.ingest_rides(spark, d, _fresh("rides"))
    v, r = spark.read.parquet(valid), spark.read.parquet(rejected)
    total = taxi._rides(spark, d).count()
    assert v.count() + r.count() == total
    assert r.where(F.col("reason").isNull()).count() == 0


def test_idempotent_batch_writer_replay(spark):
    out = _fresh("batches")
    write = sinks.idempotent_batch_writer(out)
    df = spark.range(5)
    write(df, 0)
    write(df, 0)
    write(df, 1)
    assert spark.read.parquet(out).count() == 10
