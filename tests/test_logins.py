import pytest

from tidewise.plans import logins

from .conftest import check_against_sql

CASES = [
    (logins.login_request_validation, logins.LOGIN_REQUEST_VALIDATION_SQL),
    (logins.login_request_parsing, logins.LOGIN_REQUEST_PARSING_SQL),
    (logins.credential_snapshot, logins.CREDENTIAL_SNAPSHOT_SQL),
    (logins.login_snapshot_join, logins.LOGIN_SNAPSHOT_JOIN_SQL),
    (logins.login_asof_join, logins.LOGIN_ASOF_JOIN_SQL),
    (logins.login_audit, logins.LOGIN_AUDIT_SQL),
    (logins.login_denial_bursts, logins.LOGIN_DENIAL_BURSTS_SQL),
    (logins.hourly_login_outcomes, logins.HOURLY_LOGIN_OUTCOMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, data):
    n = check_against_sql(spark, query, sql, data)
    # Bursts of more than five denials in ten minutes need more traffic than small tables have.
    assert n > 0 or query is logins.login_denial_bursts


def test_asof_with_small_buckets(spark):
    """Minute buckets force versions to be carried across many segments."""
    def q(s, d):
        from pyspark.sql import functions as F
        v = logins.known(logins.with_version(logins._requests(s, d), logins._changes(s, d),
                                             bucket_us=60_000_000))
        return v.select("partition", "offset", "username",
                        F.col("version.change_time"), F.col("version.change_order"), "granted")
    check_against_sql(spark, q, logins.LOGIN_ASOF_JOIN_SQL)
