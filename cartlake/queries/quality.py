"""Reports on event data quality and message delivery."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import discovery, quality
from cartlake.queries.sql_inputs import WITH_EVENTS, WITH_MESSAGES, json_type_sql
from cartlake.schemas import (
    ORDER_STATUSES,
    PAYMENT_STATUSES,
    TOPIC_FIELDS,
    USER_EVENT_TYPES,
    table_name,
)
from cartlake.sources.dataset import read_events, read_table

_DECLARED = [
    (topic, *field)
    for topic, fields in TOPIC_FIELDS.items()
    for field in fields.items()
]


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and retyped fields by topic and schema version, and when first seen."""
    return discovery.detect_schema_drift(read_table(spark, data_dir, "topic_messages"))


SCHEMA_DRIFT_SQL = f"""{WITH_MESSAGES},
declared(topic, field, expected) AS (VALUES {", ".join(map(str, _DECLARED))}),
objects AS (FROM typed WHERE doc IS NOT NULL),
found AS (
    SELECT message_id, member.key AS field, {json_type_sql("member.value")} AS kind, true AS present
    FROM objects, json_each(doc) member),
compared AS (
    SELECT message_id, field,
        CASE WHEN expected IS NULL THEN 'extra' WHEN present IS NULL THEN 'missing'
            WHEN kind <> expected AND (kind, expected) <> ('bigint', 'double') THEN 'type_changed'
        END AS drift
    FROM (SELECT message_id, field, expected FROM objects JOIN declared USING (topic))
    FULL JOIN found USING (message_id, field))
SELECT topic, schema_version, field, drift, count(*) AS messages, min(arrived_at) AS first_seen
FROM compared JOIN objects USING (message_id) WHERE drift IS NOT NULL GROUP BY ALL
"""


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each declared column: null, empty string and distinct counts, and maximum length."""
    return quality.profile_columns(read_events(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{topic}' AS topic, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        if('{data_type}' = 'string', count(*) FILTER ({name}::VARCHAR = ''), NULL) AS empty_count,
        if('{data_type}' = 'string', max(length({name}::VARCHAR)), NULL)::INT AS max_length
    FROM {table_name(topic)}""" for topic, name, data_type in _DECLARED
)


def event_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality rule violations that would distort the summaries, by landing date."""
    return quality.count_rule_violations(read_events(spark, data_dir))


RULE_VIOLATIONS_SQL = f"""{WITH_EVENTS},
checks AS (
    SELECT *, 'missing_id' AS rule, event_id <> '' AND user_id <> ''
        AND (topic = 'user-events' OR order_id <> '')
        AND (topic <> 'payment-events' OR payment_id <> '') AS sound
    FROM stamped
    UNION ALL SELECT *, 'bad_time', event_at IS NOT NULL FROM stamped
    UNION ALL SELECT *, 'unknown_code',
        order_status IN {ORDER_STATUSES} OR payment_status IN {PAYMENT_STATUSES}
        OR (topic = 'user-events' AND event_type IN {USER_EVENT_TYPES})
    FROM stamped
    UNION ALL SELECT *, 'type_mismatch',
        event_type IN ('ORDER_' || order_status, 'PAYMENT_' || payment_status)
    FROM stamped WHERE topic <> 'user-events'
    UNION ALL SELECT *, 'bad_amount', amount > 0 FROM stamped WHERE topic <> 'user-events')
SELECT topic, landed_at::DATE AS landed_date, rule, count(*) AS checked,
    count(*) FILTER (sound IS NOT true) AS violations
FROM checks GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays by topic and event date, to help size the refresh lookback window."""
    return quality.compute_arrival_delays(read_events(spark, data_dir))


LANDING_DELAYS_SQL = f"""{WITH_EVENTS}
SELECT topic, date, count(*) AS events, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 3600) AS over_one_hour,
    count(*) FILTER (landed_at::DATE > date) AS later_date,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(event_at)) / 1e6 AS delay FROM silver) GROUP BY ALL
"""


def topic_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-topic message gaps over 30 minutes, which suggest a stalled producer or broker."""
    return quality.find_message_gaps(read_table(spark, data_dir, "topic_messages"))


SILENCE_GAPS_SQL = f"""{WITH_MESSAGES}
SELECT topic, lag(arrived_at) OVER (PARTITION BY topic ORDER BY arrived_at) AS gap_start,
    arrived_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM payloads QUALIFY gap_seconds > 1800
"""
