import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tidewise.operators.lateness import with_event_time
from tidewise.sources.tables import read_events, scan_lines

from .conftest import sf_dir


def test_scan_lines_batch_and_stream(spark):
    # Made-up lines for the test.
    folder = tempfile.mkdtemp(prefix="tidewise-lines-")
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("first line\n\nthird, with tab\there\n")
    got = [r.line for r in scan_lines(spark, folder).collect()]
    assert sorted(got) == sorted(["first line", "", "third, with tab\there"])
    stream = scan_lines(spark, folder, streaming=True)
    q = stream.writeStream.format("memory").queryName("lines_probe").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("lines_probe").count() == 3


def test_read_events_csv_round_trip(spark):
    d = sf_dir("sf0.01")
    fares = read_events(spark, os.path.join(d, "fare_events.parquet"), "fare_events")
    out = tempfile.mkdtemp(prefix="tidewise-csv-") + "/fares"
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fares.write.options(compression="gzip", **opts).csv(out)
    back = read_events(spark, out, "fare_events", fmt="csv", **opts)
    assert back.schema == fares.schema
    assert back.exceptAll(fares).count() == 0 and fares.exceptAll(back).count() == 0


def test_with_event_time(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id long, t timestamp")
    out = with_event_time(df, F.col("t"), "1 minute")
    assert out.columns == ["id", "t", "event_time"]
