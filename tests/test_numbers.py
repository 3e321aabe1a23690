import pytest

from tidewise.plans import numbers

from .conftest import check_against_sql, rows_of_spark

CASES = [
    (numbers.digit_four_filter, numbers.DIGIT_FOUR_FILTER_SQL),
    (numbers.square_map, numbers.SQUARE_MAP_SQL),
    (numbers.divisibility_tags, numbers.DIVISIBILITY_TAGS_SQL),
    (numbers.divisibility_routing, numbers.DIVISIBILITY_ROUTING_SQL),
    (numbers.global_running_square_sum, numbers.GLOBAL_RUNNING_SQUARE_SUM_SQL),
    (numbers.feed_running_sum, numbers.FEED_RUNNING_SUM_SQL),
    (numbers.window_join_sum, numbers.WINDOW_JOIN_SUM_SQL),
    (numbers.zip_alignment, numbers.ZIP_ALIGNMENT_SQL),
    (numbers.feed_union, numbers.FEED_UNION_SQL),
    (numbers.connect_numbering, numbers.CONNECT_NUMBERING_SQL),
    (numbers.value_characters, numbers.VALUE_CHARACTERS_SQL),
    (numbers.window_value_listing, numbers.WINDOW_VALUE_LISTING_SQL),
    (numbers.labelled_text_output, numbers.LABELLED_TEXT_OUTPUT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, data):
    n = check_against_sql(spark, query, sql, data)
    # One-minute windows of a sparse feed may hold no equal pair at small scale.
    assert n > 0 or query is numbers.window_join_sum


@pytest.mark.parametrize("query,sql", [
    (numbers.global_running_square_sum, numbers.GLOBAL_RUNNING_SQUARE_SUM_SQL),
    (numbers.feed_running_sum, numbers.FEED_RUNNING_SUM_SQL),
    (numbers.zip_alignment, numbers.ZIP_ALIGNMENT_SQL),
    (numbers.connect_numbering, numbers.CONNECT_NUMBERING_SQL),
])
def test_running_with_small_blocks(spark, query, sql):
    """Many small seq blocks exercise the carry between segments."""
    check_against_sql(spark, lambda s, d: query(s, d, block=37), sql)
