"""Login audit jobs over a topic of requests and a changelog of credentials.

``login_requests`` values should read ``user,password``; ``credential_changes``
is a changelog keyed by user name whose null value deletes the user. The
password in force for a request is the latest change of its user at or
before the request time (``operators.joins.asof_join``), which is split into
time buckets so the one user who receives a large share of all attempts is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MINUTE_US, slice_width
from ..operators import aggregates, joins, rows
from ..sources import read_table

# Time slice of the as-of join within one batch of a stream; whole tables measure theirs.
ASOF_BUCKET_US = MINUTE_US


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_requests")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credential_changes")


def validated(requests: DataFrame) -> DataFrame:
    return rows.validate_lines(requests, "value")


def parsed(requests: DataFrame) -> DataFrame:
    """Valid requests re-keyed by user, with the supplied password."""
    return rows.parse_key_value(validated(requests).where("valid"), "value")


def login_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its value as stored and whether it has the user,password form."""
    return validated(_requests(spark, data_dir)).select("partition", "offset", "value", "valid")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject output: requests that fail the form check."""
    return login_request_validation(spark, data_dir).where(~F.col("valid"))


VALID_SQL = "coalesce(regexp_full_match(value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+'), false)"

LOGIN_REQUEST_VALIDATION_SQL = f"""
SELECT partition, "offset", value, {VALID_SQL} AS valid FROM login_requests
"""


def login_request_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests as (user, password) records with their position and time."""
    return parsed(_requests(spark, data_dir)).select(
        "partition", "offset", "request_time", "username", "password")


_PARSED_SQL = f"""
req AS (SELECT partition, "offset", request_time, split_part(value, ',', 1) AS username,
               split_part(value, ',', 2) AS password
        FROM login_requests WHERE {VALID_SQL})
"""

LOGIN_REQUEST_PARSING_SQL = f"WITH {_PARSED_SQL} SELECT * FROM req"


def credential_table(changes: DataFrame) -> DataFrame:
    """Latest (change_time, offset) row per user; deleted users removed."""
    return joins.changelog_table(changes, ["key"], ["change_time", "offset", "partition"],
                                 ["value", "change_time"])


def credential_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current password table: latest value per user, deletes removed."""
    return credential_table(_changes(spark, data_dir)).select(
        F.col("key").alias("username"), F.col("value").alias("password"),
        F.col("change_time").alias("changed_at"))


CREDENTIAL_SNAPSHOT_SQL = """
WITH l AS (SELECT key, value, change_time,
                  row_number() OVER (PARTITION BY key ORDER BY change_time DESC, "offset" DESC) AS rn
           FROM credential_changes WHERE key IS NOT NULL)
SELECT key AS username, value AS password, change_time AS changed_at FROM l
WHERE rn = 1 AND value IS NOT NULL
"""


def login_snapshot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests joined to the final credential table, with whether the password matches."""
    reqs = parsed(_requests(spark, data_dir))
    table = credential_table(_changes(spark, data_dir)).select(
        F.col("key").alias("_user"), F.col("value").alias("_secret"))
    j = joins.table_lookup_join(reqs, table, ["username"], ["_user"])
    return j.select("partition", "offset", "username",
                    (F.col("password") == F.col("_secret")).alias("granted"))


LOGIN_SNAPSHOT_JOIN_SQL = f"""
WITH {_PARSED_SQL},
l AS (SELECT key, value,
             row_number() OVER (PARTITION BY key ORDER BY change_time DESC, "offset" DESC) AS rn
      FROM credential_changes WHERE key IS NOT NULL)
SELECT r.partition, r."offset", r.username, r.password = l.value AS granted
FROM req r JOIN l ON l.key = r.username AND l.rn = 1 AND l.value IS NOT NULL
"""


def _asof(requests: DataFrame, changes: DataFrame, bucket_us: int | None) -> DataFrame:
    changes = changes.select(F.col("key").alias("username"), "change_time", "offset", "partition", "value")
    return joins.asof_join(requests, changes, key="username", record_time="request_time",
                           change_time="change_time", change_order="offset", payload=["value"],
                           change_tiebreak="partition", bucket_us=bucket_us or slice_width(requests, "request_time"))


def with_version(requests: DataFrame, changes: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Valid requests with the credential version in force at their time (struct ``version``).

    ``bucket_us`` is the time slice in which one task scans a user's requests.
    """
    reqs = parsed(requests).select("username", "partition", "offset", "request_time", "password")
    return _asof(reqs, changes, bucket_us)


def known(versioned: DataFrame) -> DataFrame:
    """Requests whose user exists at request time, with ``granted``."""
    return (versioned.where(F.col("version").isNotNull() & F.col("version.value").isNotNull())
            .withColumn("granted", F.col("password") == F.col("version.value")))


def login_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests joined to the credential version in force at the request's time."""
    v = known(with_version(_requests(spark, data_dir), _changes(spark, data_dir)))
    return v.select("partition", "offset", "username",
                    F.col("version.change_time").alias("version_time"),
                    F.col("version.change_order").alias("version_offset"), "granted")


_VERSION_SQL = f"""
WITH {_PARSED_SQL},
v AS (SELECT r.*, c.change_time AS version_time, c."offset" AS version_offset, c.value AS secret,
             row_number() OVER (PARTITION BY r.partition, r."offset"
                                ORDER BY c.change_time DESC, c."offset" DESC) AS rn
      FROM req r JOIN credential_changes c
        ON c.key = r.username AND c.change_time <= r.request_time),
k AS (SELECT * FROM v WHERE rn = 1 AND secret IS NOT NULL)
"""

LOGIN_ASOF_JOIN_SQL = _VERSION_SQL + """
SELECT partition, "offset", username, version_time, version_offset, password = secret AS granted
FROM k
"""


def audit_message(granted: str = "granted", user: str = "username"):
    return F.concat(F.when(F.col(granted), F.lit("Access granted to "))
                    .otherwise(F.lit("Access denied to ")), F.col(user))


def login_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """An access-granted or access-denied message for each valid request of a known user."""
    v = known(with_version(_requests(spark, data_dir), _changes(spark, data_dir)))
    return v.select("partition", "offset", "request_time", "username", "granted",
                    audit_message().alias("message"))


def audit_records(audit: DataFrame) -> DataFrame:
    """Messages as topic records with a null key, ready for ``sources.sinks.sink_topic``."""
    return audit.select(F.lit(None).cast("string").alias("key"), F.col("message").alias("value"))


LOGIN_AUDIT_SQL = _VERSION_SQL + """
SELECT partition, "offset", request_time, username, password = secret AS granted,
       CASE WHEN password = secret THEN 'Access granted to ' ELSE 'Access denied to ' END
       || username AS message
FROM k
"""


def login_denial_bursts(spark: SparkSession, data_dir: str, threshold: int = 5,
                        size: str = "10 minutes") -> DataFrame:
    """Users denied more than ``threshold`` times within one tumbling window."""
    v = known(with_version(_requests(spark, data_dir), _changes(spark, data_dir)))
    denied = v.where(~F.col("granted"))
    counts = aggregates.tumbling_agg(denied, "request_time", size, ["username"],
                                     F.count(F.lit(1)).alias("denials"))
    return counts.where(F.col("denials") > threshold).select("username", "window_end", "denials")


LOGIN_DENIAL_BURSTS_SQL = _VERSION_SQL + """
SELECT username, make_timestamp((epoch_us(request_time) // 600000000 + 1) * 600000000) AS window_end,
       count(*) AS denials
FROM k WHERE password <> secret GROUP BY 1, 2 HAVING count(*) > 5
"""


def hourly_login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: all requests, malformed ones, unknown users, granted and denied.

    Malformed requests pass the join without a user, so that one aggregation counts everything.
    """
    requests = rows.parse_key_value(validated(_requests(spark, data_dir)), "value").select(
        F.when(F.col("valid"), F.col("username")).alias("username"), "request_time", "password", "valid")
    versioned = _asof(requests, _changes(spark, data_dir), None)
    outcome = (F.when(~F.col("valid"), "invalid")
               .when(F.col("version.value").isNull(), "unknown_user")
               .when(F.col("password") == F.col("version.value"), "granted")
               .otherwise("denied"))
    outcomes = ["invalid", "unknown_user", "granted", "denied"]
    return aggregates.tumbling_agg(
        versioned.select("request_time", outcome.alias("outcome")), "request_time", "1 hour", [],
        F.count(F.lit(1)).alias("requests"), *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in outcomes],
    ).select("window_end", "requests", *outcomes)


HOURLY_LOGIN_OUTCOMES_SQL = _VERSION_SQL + """,
o AS (SELECT q.request_time,
             CASE WHEN r.username IS NULL THEN 'invalid'
                  WHEN k.secret IS NULL THEN 'unknown_user'
                  WHEN k.password = k.secret THEN 'granted' ELSE 'denied' END AS outcome
      FROM login_requests q
      LEFT JOIN req r ON q.partition = r.partition AND q."offset" = r."offset"
      LEFT JOIN k ON q.partition = k.partition AND q."offset" = k."offset")
SELECT make_timestamp((epoch_us(request_time) // 3600000000 + 1) * 3600000000) AS window_end,
       count(*) AS requests, count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'unknown_user') AS unknown_user,
       count(*) FILTER (outcome = 'granted') AS granted,
       count(*) FILTER (outcome = 'denied') AS denied
FROM o GROUP BY 1
"""
