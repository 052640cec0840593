"""User behavior and journey reports."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import journeys, sessions, users
from cartlake.queries.sql_inputs import WITH_EVENTS, WITH_USER_ROWS, session_numbers_sql
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, USERS_TOPIC
from cartlake.sources.dataset import read_events


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions across all topics, with order counts and a successful-payment flag."""
    return sessions.build_shopping_sessions(read_events(spark, data_dir))


SHOPPING_SESSIONS_SQL = f"""{WITH_USER_ROWS}
SELECT user_id, session_number, min(event_at) AS session_start, max(event_at) AS session_end,
    count(*) AS events, count(DISTINCT order_id) FILTER (order_status = 'CREATED') AS orders,
    bool_or(payment_status = 'SUCCESS') IS true AS paid
FROM {session_numbers_sql("user_rows")} GROUP BY ALL
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the login, activity, order and successful-payment funnel per registration cohort."""
    return journeys.funnel(read_events(spark, data_dir))


FUNNEL_SQL = f"""{WITH_USER_ROWS},
reached(user_id, stage, reached_at, cohort_date) AS (
    SELECT user_id, 1, min(event_at), min(date)
    FROM user_rows WHERE event_type = 'USER_REGISTERED' GROUP BY user_id
    UNION ALL
    SELECT user_id, stage + 1, min(event_at), cohort_date
    FROM reached JOIN user_rows USING (user_id)
    WHERE event_at >= reached_at
        AND event_type = ['USER_LOGIN', 'USER_ACTIVITY', 'ORDER_CREATED', 'PAYMENT_SUCCESS'][stage]
    GROUP BY ALL)
SELECT cohort_date, count(*) FILTER (stage = 1) AS registered,
    count(*) FILTER (stage = 2) AS logged_in, count(*) FILTER (stage = 3) AS browsed,
    count(*) FILTER (stage = 4) AS ordered, count(*) FILTER (stage = 5) AS paid,
    paid / registered AS conversion
FROM reached GROUP BY cohort_date
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily registration cohort."""
    return users.compute_cohort_retention(read_events(spark, data_dir, USERS_TOPIC))


RETENTION_SQL = f"""{WITH_USER_ROWS},
members AS (
    SELECT user_id, min(date) AS cohort_date, count(*) OVER (PARTITION BY min(date)) AS cohort_size
    FROM activity WHERE event_type = 'USER_REGISTERED' GROUP BY user_id)
SELECT cohort_date, (date - cohort_date)::INT AS day_offset, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN activity USING (user_id) WHERE date >= cohort_date GROUP BY 1, 2, 3
"""


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and rolling 7-day active users, new users and stickiness (DAU/WAU)."""
    return users.compute_rolling_active_users(read_events(spark, data_dir, USERS_TOPIC))


ROLLING_ACTIVE_USERS_SQL = f"""{WITH_USER_ROWS},
user_days AS (
    SELECT user_id, date AS active_on, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM activity GROUP BY user_id, date)
SELECT date, count(*) FILTER (active_on = date) AS daily_users,
    count(DISTINCT user_id) AS weekly_users, count(*) FILTER (first_date = date) AS new_users,
    daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT date FROM activity) JOIN user_days ON active_on BETWEEN date - 6 AND date
GROUP BY date
"""


def user_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, orders, payments and most frequent payment method."""
    return users.build_lifetime_summary(read_events(spark, data_dir))


LIFETIME_SUMMARY_SQL = f"""{WITH_USER_ROWS},
usual AS (
    SELECT user_id, payment_method FROM user_rows WHERE payment_method IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, payment_method) = 1)
SELECT user_id, min(event_at) AS first_seen, max(event_at) AS last_seen,
    count(DISTINCT date) AS active_days, count(*) AS events,
    count(DISTINCT order_id) FILTER (topic = 'order-events') AS orders,
    count(DISTINCT order_id) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    count(DISTINCT payment_id) FILTER (payment_status = 'SUCCESS') AS successful_payments,
    count(DISTINCT payment_id) FILTER (payment_status = 'FAILED') AS failed_payments,
    min(usual.payment_method) AS usual_method
FROM user_rows LEFT JOIN usual USING (user_id) GROUP BY user_id
"""


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube user activity by date, device type, platform and country to support report filters."""
    return users.build_activity_cube(read_events(spark, data_dir, USERS_TOPIC))


ACTIVITY_CUBE_SQL = f"""{WITH_EVENTS}
SELECT grouping(date, device_type, platform, location_country)::INT AS level,
    date, device_type, platform, location_country, count(*) AS events,
    count(*) FILTER (event_type = 'USER_LOGIN') AS logins, count(DISTINCT user_id) AS users
FROM silver WHERE topic = 'user-events'
GROUP BY CUBE (date, device_type, platform, location_country) HAVING count(*) > 0
"""


def journey_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive event types in user journeys across all topics."""
    return journeys.transitions(read_events(spark, data_dir))


TRANSITIONS_SQL = f"""{WITH_USER_ROWS},
steps AS (
    SELECT user_id, event_type AS from_type,
        lead(event_type) OVER (PARTITION BY user_id ORDER BY event_at, event_type) AS to_type
    FROM (SELECT DISTINCT user_id, event_at, event_type FROM user_rows)
    WHERE event_type IS NOT NULL)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM steps WHERE to_type IS NOT NULL GROUP BY from_type, to_type
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by placing or paying for the same orders."""
    return users.find_linked_accounts(
        read_events(spark, data_dir, ORDERS_TOPIC, PAYMENTS_TOPIC)
    )


LINKED_ACCOUNTS_SQL = f"""{WITH_EVENTS},
involved AS (SELECT DISTINCT order_id, user_id FROM typed WHERE order_id <> '' AND user_id <> ''),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM involved a JOIN involved b USING (order_id)),
reachable(user_id, smaller) AS (
    SELECT user_id, user_id FROM involved
    UNION SELECT other, smaller FROM reachable JOIN links USING (user_id) WHERE smaller < other)
SELECT user_id, min(smaller) AS group_id, count(*) OVER (PARTITION BY min(smaller)) AS group_size
FROM reachable GROUP BY user_id
"""
