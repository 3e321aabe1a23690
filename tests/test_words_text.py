from collections import Counter

import pytest

from tidewise.plans import text, words

from . import brute_force as ref
from .conftest import assert_same_rows, check_against_sql, rows_of_spark, sf_dir

DATA = ["sf0.01", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_topic_scan(spark, data):
    d = sf_dir(data)
    got = rows_of_spark(words.topic_scan(spark, d).select("partition", "offset", "key", "value"))
    want = [(r["partition"], r["offset"], ref.decode(r["key"]), ref.decode(r["value"]))
            for r in ref.table(d, "word_log")]
    assert_same_rows(got, want)


@pytest.mark.parametrize("data", DATA)
def test_word_count_table(spark, data):
    d = sf_dir(data)
    got = rows_of_spark(words.word_count_table(spark, d))
    c = Counter(ref.decode(r["value"]) for r in ref.table(d, "word_log") if r["value"] is not None)
    assert_same_rows(got, list(c.items()))
    assert sum(n for _, n in got) == sum(c.values())


def _messages(d):
    return [((r["timestamp"], r["partition"], r["offset"]), (r["partition"], r["offset"]),
             ref.decode(r["value"])) for r in ref.table(d, "word_log") if r["value"] is not None]


@pytest.mark.parametrize("data", DATA)
def test_monitored_word_count(spark, data):
    d = sf_dir(data)
    got = rows_of_spark(words.monitored_word_count(spark, d, bucket_us=600_000_000))
    want = [(i[0], i[1], w, n) for i, w, n in ref.running_counts(_messages(d))]
    assert_same_rows(got, want)


def test_metric_points(spark):
    d = sf_dir("sf0.01")
    got = rows_of_spark(words.metric_points(spark, d, bucket_us=600_000_000)
                        .select("partition", "offset", "series", "measurement", "value"))
    msgs = _messages(d)
    want = [(i[0], i[1], "word", w, str(n)) for i, w, n in ref.running_counts(msgs)]
    total = ref.running_counts([(k, i, "") for k, i, _ in msgs])
    want += [(i[0], i[1], "counter", "counter", str(n)) for i, _, n in total]
    assert_same_rows(got, want)


@pytest.mark.parametrize("data", DATA)
def test_word_throughput_series(spark, data):
    assert check_against_sql(spark, words.word_throughput_series,
                             words.WORD_THROUGHPUT_SERIES_SQL, data) > 0


@pytest.mark.parametrize("data", DATA)
def test_heavy_hitters_exact_for_candidates(spark, data):
    d = sf_dir(data)
    got = rows_of_spark(words.approx_word_heavy_hitters(spark, d, counters=50))
    c = Counter(ref.decode(r["value"]) for r in ref.table(d, "word_log") if r["value"] is not None)
    n = sum(c.values())
    want = [(w, k) for w, k in c.items() if k >= 0.01 * n]
    assert_same_rows(got, want)


def _lines(d):
    return ref.distinct(ref.table(d, "text_lines"))


@pytest.mark.parametrize("data", DATA)
def test_line_tokens(spark, data):
    d = sf_dir(data)
    got = rows_of_spark(text.line_tokens(spark, d))
    want = [(r["line_id"], i, t) for r in _lines(d) for i, t in enumerate(ref.tokens(r["line"]))]
    assert_same_rows(got, want)


@pytest.mark.parametrize("data", DATA)
def test_text_word_count(spark, data):
    d = sf_dir(data)
    got = rows_of_spark(text.text_word_count(spark, d))
    c = Counter(t for r in _lines(d) for t in ref.tokens(r["line"]))
    assert_same_rows(got, [(w, n, str(n)) for w, n in c.items()])


@pytest.mark.parametrize("data", DATA)
def test_running_token_count(spark, data):
    d = sf_dir(data)
    got = rows_of_spark(text.running_token_count(spark, d, bucket_us=300_000_000))
    items = [((r["received_time"], r["line_id"], i), (r["line_id"], i), t)
             for r in _lines(d) for i, t in enumerate(ref.tokens(r["line"]))]
    want = [(i[0], i[1], w, n) for i, w, n in ref.running_counts(items)]
    assert_same_rows(got, want)


@pytest.mark.parametrize("data", DATA)
def test_shout_lines(spark, data):
    d = sf_dir(data)
    got = rows_of_spark(text.shout_lines(spark, d))
    want = [(r["line_id"], ">>> " + r["line"].upper()) for r in _lines(d) if r["line"] is not None]
    assert_same_rows(got, want)


@pytest.mark.parametrize("data", DATA)
def test_line_topic_publish(spark, data):
    d = sf_dir(data)
    got = rows_of_spark(text.line_topic_publish(spark, d))
    want = [(r["line_id"], r["line"][:1], r["line"]) for r in _lines(d) if r["line"] is not None]
    assert_same_rows(got, want)


def test_tokenizer_edge_cases(spark):
    # Made-up lines covering the split rules.
    cases = [" A b.", "", "!!", "café", None, "a\tb\r", "x__1 ÉTÉ"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "line_id long, line string")
    from tidewise.functions.text import tokens
    got = {r.line_id: r.t for r in df.select("line_id", tokens("line").alias("t")).collect()}
    for i, c in enumerate(cases):
        assert (got[i] or []) == ref.tokens(c), c
    assert got[0] == ["", "a", "b"] and got[1] == [""] and got[2] == [] and got[3] == ["caf"]
