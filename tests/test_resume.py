"""A stream stopped and restarted from its checkpoint loses and repeats nothing."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from .conftest import sf_dir


def _stage(src_dir, parts):
    """Split the word topic into arrival-ordered files, written one group at a time."""
    table = pq.read_table(os.path.join(src_dir, "word_log.parquet")).sort_by(
        [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def test_login_audit_in_arrival_chunks_equals_batch(spark):
    """Both topics arrive in time-ordered chunks over several resumed runs."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.compute as pc

    from tidewise.plans import logins
    from tidewise.streaming.logins import streaming_login_audit

    from .conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

    src = sf_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="tidewise-login-")
    inbox = os.path.join(scratch, "in")
    req = pq.read_table(os.path.join(src, "login_requests.parquet"))
    chg = pq.read_table(os.path.join(src, "credential_changes.parquet"))
    for name in ("login_requests", "credential_changes"):
        os.makedirs(os.path.join(inbox, f"{name}.parquet"))
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    cuts = [start + dt.timedelta(days=d) for d in (2, 4, 6)] + [dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)]
    lo = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    work = os.path.join(scratch, "work")
    for i, hi in enumerate(cuts):
        for name, tbl, col in (("login_requests", req, "request_time"),
                               ("credential_changes", chg, "change_time")):
            t = tbl.column(col)
            mask = pc.and_(pc.greater_equal(t, pa.scalar(lo, t.type)), pc.less(t, pa.scalar(hi, t.type)))
            pq.write_table(tbl.filter(mask), os.path.join(inbox, f"{name}.parquet", f"part-{i}.parquet"))
        lo = hi
        last = i == len(cuts) - 1
        got = streaming_login_audit(spark, inbox, work, close=last)
        latest = max(os.listdir(os.path.join(work, "waiting")), key=lambda name: int(name.split("=")[1]))
        waiting = spark.read.parquet(os.path.join(work, "waiting", latest))
        assert waiting.join(got, ["partition", "offset"]).isEmpty()  # no audited request is read again
        assert waiting.count() < req.num_rows / 10
    want = rows_of_duck(duck(src), 'SELECT partition, "offset", username, message FROM ('
                        + logins.LOGIN_AUDIT_SQL + ")")
    assert_same_rows(rows_of_spark(got), want)
    topic = spark.read.parquet(os.path.join(work, "topic")).collect()
    assert {r["key"] for r in topic} == {None}
    assert Counter(r["value"] for r in topic) == Counter(r[3] for r in want)


def test_monitored_word_count_stream_in_chunks_equals_batch(spark):
    from tidewise.plans import words
    from tidewise.streaming import words as stream_words

    from .conftest import assert_same_rows, rows_of_spark

    src = sf_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="tidewise-monitor-")
    inbox = os.path.join(scratch, "in", "word_log.parquet")
    os.makedirs(inbox)
    work = os.path.join(scratch, "work")
    for i, chunk in enumerate(_stage(src, 3)):
        pq.write_table(chunk, os.path.join(inbox, f"part-{i:03d}.parquet"))
        got = stream_words.monitored_word_count_stream(spark, os.path.join(scratch, "in"), work)
    assert_same_rows(rows_of_spark(got), rows_of_spark(words.monitored_word_count(spark, src)))
    assert_same_rows(rows_of_spark(stream_words.monitored_points(spark, work)),
                     rows_of_spark(words.metric_points(spark, src)))
    assert_same_rows(rows_of_spark(stream_words.monitored_throughput(spark, work)),
                     rows_of_spark(words.word_throughput_series(spark, src)))


def test_login_audit_of_a_request_older_than_the_recent_changes(spark):
    """A request that comes days late is judged by the password of its own time."""
    import datetime as dt

    from tidewise.streaming.logins import streaming_login_audit

    scratch = tempfile.mkdtemp(prefix="tidewise-late-login-")
    work = os.path.join(scratch, "work")
    types = {name: pq.read_schema(os.path.join(sf_dir("sf0.01"), f"{name}.parquet"))
             for name in ("login_requests", "credential_changes")}

    def add(name, run, rows):
        import pyarrow as pa
        folder = os.path.join(scratch, "in", f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        full = [{**dict.fromkeys(types[name].names), "partition": 0, **r} for r in rows]
        pq.write_table(pa.Table.from_pylist(full, schema=types[name]), os.path.join(folder, f"{run}.parquet"))

    def day(n):
        return dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)

    # users and passwords are made up for the test
    add("credential_changes", 0, [{"offset": 0, "change_time": day(1), "key": "ann", "value": "old"},
                                  {"offset": 1, "change_time": day(5), "key": "ann", "value": "new"},
                                  {"offset": 2, "change_time": day(9), "key": "bob", "value": "b"}])
    add("login_requests", 0, [{"offset": 0, "request_time": day(9), "value": "ann,new"}])
    streaming_login_audit(spark, os.path.join(scratch, "in"), work, close=False)
    add("credential_changes", 1, [{"offset": 3, "change_time": day(10), "key": "bob", "value": "c"}])
    add("login_requests", 1, [{"offset": 1, "request_time": day(2), "value": "ann,old"},
                              {"offset": 2, "request_time": day(10), "value": "ann,new"}])
    got = streaming_login_audit(spark, os.path.join(scratch, "in"), work)
    assert sorted((r.offset, r.message) for r in got.collect()) == [
        (0, "Access granted to ann"), (1, "Access granted to ann"), (2, "Access granted to ann")]
