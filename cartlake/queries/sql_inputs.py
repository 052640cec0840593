"""Common table expressions (CTEs) shared by the DuckDB queries.

Each ``WITH`` clause defines ``stamped`` (all input rows with ``event_at`` and ``date``), ``silver``
(valid rows only), and the gold summaries ``gold_orders``, ``gold_payments`` and ``gold_users``.
"""

from cartlake.schemas import EVENT_FIELDS, SILVER_COLUMNS, TOPIC_FIELDS, TOPICS

SILVER_SELECT_LIST = ", ".join(SILVER_COLUMNS)

# ISO-8601 timestamp: date, time, optional fractional seconds, and a UTC offset of at most 18 hours.
_INSTANT_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
)


def instant_sql(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string into a UTC timestamp, or null if invalid."""
    sign, hours, minutes = (
        f"({expr})[{bounds}]" for bounds in ("-6:-6", "-5:-4", "-2:")
    )
    return rf"""CASE WHEN regexp_full_match({expr}, '{_INSTANT_PATTERN}')
        THEN TRY_CAST(left({expr}, 19) AS TIMESTAMP)
            + to_microseconds(rpad(regexp_extract({expr}, '\.(\d+)', 1), 6, '0')::BIGINT)
            - to_minutes(CASE WHEN {expr} LIKE '%Z' THEN 0
                ELSE ({sign} || '1')::INT * ({hours}::INT * 60 + {minutes}::INT) END)
        END"""


def json_type_sql(expr: str) -> str:
    """Return SQL for a JSON value's type: string, bigint, double, boolean, array, struct or null."""
    return f"""CASE
        WHEN json_type({expr}) LIKE '%INT' AND TRY_CAST(({expr})::VARCHAR AS BIGINT) IS NOT NULL
            THEN 'bigint'
        WHEN json_type({expr}) LIKE '%INT' THEN 'double'
        WHEN json_type({expr}) = 'VARCHAR' THEN 'string'
        WHEN json_type({expr}) = 'OBJECT' THEN 'struct'
        ELSE nullif(lower(json_type({expr})), 'null') END"""


def json_object_sql(expr: str) -> str:
    """Return SQL that casts a string to JSON, or null if it is not a valid JSON object."""
    return f"""CASE WHEN json_valid({expr}) THEN
        CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"""


def session_numbers_sql(relation: str) -> str:
    """Return a subquery that sessionizes ``relation`` by adding a per-user ``session_number``."""
    return f"""(
    SELECT *, (1 + count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY event_at))::INT AS session_number
    FROM (
        SELECT *, event_at - lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at) AS pause
        FROM {relation}))"""


def _field_text_sql(name: str) -> str:
    topics = ", ".join(f"'{topic}'" for topic in TOPICS if name in TOPIC_FIELDS[topic])
    return (
        f"CASE WHEN topic IN ({topics}) THEN json_extract_string(doc, '$.{name}') END"
    )


def _typed_field_sql(name: str, dtype: str) -> str:
    if dtype == "string":
        return f"{_field_text_sql(name)} AS {name}"
    actual_type = json_type_sql(f"json_extract(doc, '$.{name}')")
    cast_expr = f"({_field_text_sql(name)})::{dtype}"
    return f"CASE WHEN {actual_type} IN ('bigint', '{dtype}') THEN {cast_expr} END AS {name}"


_NUMERIC_FIELDS = [name for name, dtype in EVENT_FIELDS.items() if dtype != "string"]
_TYPE_MISMATCH_SQL = " OR ".join(
    f"{name} IS NULL AND {_field_text_sql(name)} IS NOT NULL"
    for name in _NUMERIC_FIELDS
)

_LAYER_CTES = f"""
stamped AS (
    SELECT *, event_at::DATE AS date, hour(event_at)::INT AS hour,
        coalesce(order_amount, payment_amount) AS amount
    FROM (SELECT *, {instant_sql("event_time")} AS event_at FROM typed)),
silver AS (SELECT * FROM stamped WHERE event_at IS NOT NULL AND NOT mistyped),
gold_orders AS (
    SELECT count(*) AS total_orders,
        count(*) FILTER (order_status = 'COMPLETED') AS completed_orders,
        count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
        sum(order_amount) AS total_order_amount, date
    FROM silver WHERE topic = 'order-events' GROUP BY ALL),
gold_payments AS (
    SELECT count(*) AS total_payments,
        count(*) FILTER (payment_status = 'SUCCESS') AS successful_payments,
        count(*) FILTER (payment_status = 'FAILED') AS failed_payments,
        count(*) FILTER (payment_status = 'INITIATED') AS initiated_payments,
        sum(if(payment_status = 'SUCCESS', payment_amount, 0)) AS total_success_amount, date
    FROM silver WHERE topic = 'payment-events' GROUP BY ALL),
gold_users AS (
    SELECT user_id, count(*) AS total_events,
        count(*) FILTER (event_type = 'USER_REGISTERED') AS registrations,
        count(*) FILTER (event_type = 'USER_LOGIN') AS logins,
        count(*) FILTER (event_type = 'USER_ACTIVITY') AS activities,
        count(DISTINCT device_type) AS device_count, date
    FROM silver WHERE topic = 'user-events' GROUP BY ALL)"""

_TYPED_PAYLOADS_CTE = f"""
typed AS (
    SELECT *, {_TYPE_MISMATCH_SQL} AS mistyped
    FROM (SELECT *, {", ".join(_typed_field_sql(name, dtype) for name, dtype in EVENT_FIELDS.items())}
        FROM (SELECT *, {json_object_sql("payload")} AS doc FROM payloads)))"""

WITH_EVENTS = f"""WITH RECURSIVE typed AS (
    SELECT *, false AS mistyped FROM (
        SELECT *, 'order-events' AS topic FROM order_events
        UNION ALL BY NAME SELECT *, 'payment-events' AS topic FROM payment_events
        UNION ALL BY NAME SELECT *, 'user-events' AS topic FROM user_events)), {_LAYER_CTES}"""

WITH_USER_ROWS = f"""{WITH_EVENTS},
user_rows AS (FROM silver WHERE user_id IS NOT NULL),
activity AS (FROM user_rows WHERE topic = 'user-events')"""

WITH_MESSAGES = f"""WITH payloads AS (SELECT * FROM topic_messages WHERE topic IN {TOPICS}),
{_TYPED_PAYLOADS_CTE}, {_LAYER_CTES}"""

WITH_LINES = f"""WITH files AS (
    SELECT *, split_part(object_key, '/', 1)[7:] AS topic,
        split_part(object_key, '/', 2)[6:] AS folder_date,
        split_part(object_key, '/', 3)[6:] AS folder_hour
    FROM bronze_objects),
payloads AS (
    SELECT topic, folder_date, folder_hour, payload
    FROM (SELECT *, unnest(string_split(body, chr(10))) AS payload FROM files)
    WHERE payload <> ''),
{_TYPED_PAYLOADS_CTE}, {_LAYER_CTES}"""
