"""Reports computed at order grain rather than order event grain."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import orders
from cartlake.plans import upserts
from cartlake.queries.loads import WEEKLY_CUTOFFS, split_by_time
from cartlake.queries.sql_inputs import WITH_EVENTS
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, USERS_TOPIC
from cartlake.sources.dataset import read_events
from cartlake.sources.lake import Lake

_WITH_ORDER_ROWS = f"""{WITH_EVENTS},
order_rows AS (FROM silver WHERE topic = 'order-events' AND order_id IS NOT NULL)"""


def order_current_state(
    spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Upsert order events in batches and return the latest state of each order."""
    lake = Lake.scratch(spark)
    batches = split_by_time(
        read_events(spark, data_dir, ORDERS_TOPIC), "landed_at", *cutoffs
    )
    for batch_number, events in enumerate(batches, start=1):
        upserts.upsert_orders(lake, events, f"load-{batch_number}")
    return upserts.order_state_table(lake).read().drop("date")


ORDER_STATES_SQL = f"""{_WITH_ORDER_ROWS}
SELECT order_id, order_status, order_amount, currency, user_id,
    min(event_at) OVER same_order AS first_time, max(event_at) OVER same_order AS last_time,
    count(*) OVER same_order AS events
FROM order_rows WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number()
    OVER (same_order ORDER BY event_at DESC, order_status, order_amount, currency, user_id) = 1
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history as SCD Type 2 intervals for point-in-time lookups."""
    return orders.status_history(read_events(spark, data_dir, ORDERS_TOPIC))


STATUS_HISTORY_SQL = f"""{_WITH_ORDER_ROWS},
changes AS (
    FROM order_rows WHERE order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY event_at, order_status DESC))
SELECT order_id, (row_number() OVER history)::INT AS version, order_status, event_at AS valid_from,
    lead(event_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY order_id ORDER BY event_at, order_status DESC)
"""


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue net of cancellations by date and currency, counting each order once."""
    return orders.net_revenue(read_events(spark, data_dir, ORDERS_TOPIC))


NET_REVENUE_SQL = f"""{_WITH_ORDER_ROWS},
completions AS (
    SELECT *, order_id IN (SELECT order_id FROM order_rows WHERE order_status = 'CANCELLED')
        AS cancelled
    FROM order_rows WHERE order_status = 'COMPLETED'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_at, order_amount, currency) = 1)
SELECT date, currency, count(*) AS completed_orders,
    count(*) FILTER (cancelled) AS cancelled_orders, coalesce(sum(order_amount), 0) AS gross_amount,
    coalesce(sum(order_amount) FILTER (NOT cancelled), 0) AS net_amount
FROM completions GROUP BY ALL
"""


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with payments to find missing, duplicate and mismatched payments."""
    return orders.reconcile_payments(
        read_events(spark, data_dir, ORDERS_TOPIC, PAYMENTS_TOPIC)
    )


PAYMENT_VERDICTS_SQL = """
WITH ordered AS (
    SELECT order_id, max(order_amount) AS order_amount, true AS known
    FROM order_events GROUP BY ALL),
attempts AS (
    SELECT order_id, payment_id, max(payment_amount) AS worth
    FROM payment_events WHERE payment_status = 'SUCCESS' AND payment_id IS NOT NULL GROUP BY ALL),
paid AS (
    SELECT order_id, count(*) AS successes, sum(worth) AS paid_amount FROM attempts GROUP BY ALL)
SELECT order_id, order_amount, coalesce(successes, 0) AS payments, paid_amount,
    CASE WHEN known IS NULL THEN 'no_order' WHEN payments = 0 THEN 'unpaid'
        WHEN payments > 1 THEN 'multiple_payments' WHEN order_amount = paid_amount THEN 'matched'
        WHEN order_amount <> paid_amount THEN 'amount_mismatch' ELSE 'amount_unknown' END AS verdict
FROM (SELECT order_id FROM order_events UNION SELECT order_id FROM payment_events)
LEFT JOIN ordered USING (order_id) LEFT JOIN paid USING (order_id)
WHERE order_id IS NOT NULL
"""


def orders_by_last_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each new order to the user's most recent platform in the preceding 24 hours."""
    return orders.attribute_orders_to_platform(
        read_events(spark, data_dir, ORDERS_TOPIC, USERS_TOPIC)
    )


LAST_PLATFORM_SQL = f"""{_WITH_ORDER_ROWS},
created AS (
    SELECT order_id, user_id, event_at AS ordered_at FROM order_rows WHERE order_status = 'CREATED'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_at, user_id) = 1)
SELECT created.*, platform, event_at AS seen_at
FROM created LEFT JOIN (FROM silver WHERE platform IS NOT NULL) seen
    ON seen.user_id = created.user_id
    AND event_at BETWEEN ordered_at - INTERVAL 24 HOURS AND ordered_at
QUALIFY row_number() OVER (PARTITION BY created.order_id ORDER BY event_at DESC, platform) = 1
"""
