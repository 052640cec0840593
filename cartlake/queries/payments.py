"""Reports on payment attempts."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import payments
from cartlake.queries.sql_inputs import WITH_EVENTS
from cartlake.schemas import PAYMENTS_TOPIC
from cartlake.sources.dataset import read_events

_WITH_PAYMENT_ROWS = (
    f"{WITH_EVENTS}, payment_rows AS (FROM silver WHERE topic = 'payment-events')"
)


def payment_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment attempt with its outcome and settlement latency."""
    return payments.get_attempt_outcomes(read_events(spark, data_dir, PAYMENTS_TOPIC))


ATTEMPT_OUTCOMES_SQL = f"""{_WITH_PAYMENT_ROWS}
SELECT payment_id, min(event_at) FILTER (payment_status = 'INITIATED') AS initiated_at,
    max(event_at) FILTER (settles) AS settled_at,
    coalesce(last(payment_status ORDER BY event_at, payment_status) FILTER (settles), 'OPEN')
        AS outcome,
    (epoch_us(settled_at) - epoch_us(initiated_at)) / 1e6 AS seconds,
    count(DISTINCT payment_status) FILTER (settles) = 2 AS conflicting
FROM (SELECT *, payment_status IN ('SUCCESS', 'FAILED') AS settles FROM payment_rows)
WHERE payment_id IS NOT NULL GROUP BY payment_id
"""


def payment_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the payment failure ratio by method and failure reason."""
    return payments.summarize_failures(read_events(spark, data_dir, PAYMENTS_TOPIC))


FAILURE_BREAKDOWN_SQL = f"""{_WITH_PAYMENT_ROWS},
reasons AS (
    SELECT payment_method, failure_reason, count(*) AS failures, count(DISTINCT user_id) AS users
    FROM payment_rows WHERE payment_status = 'FAILED' GROUP BY ALL),
methods AS (
    SELECT payment_method AS method, count(*) AS all_rows,
        count(*) FILTER (payment_status = 'FAILED') AS failed_rows
    FROM payment_rows GROUP BY ALL)
SELECT reasons.*, failures / failed_rows AS share_of_failures,
    failed_rows / all_rows AS method_failure_ratio
FROM reasons JOIN methods ON payment_method IS NOT DISTINCT FROM method
"""


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders paid within 24 hours of their first failure, by failed and retry method."""
    return payments.compute_retry_recovery(read_events(spark, data_dir, PAYMENTS_TOPIC))


RETRY_RECOVERY_SQL = f"""{_WITH_PAYMENT_ROWS},
failure AS (
    FROM payment_rows WHERE payment_status = 'FAILED' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_at, payment_method) = 1),
followed AS (
    SELECT failure.payment_method AS failed_method, rescue.payment_method AS rescue_method,
        (epoch_us(rescue.event_at) - epoch_us(failure.event_at)) / 1e6 AS wait
    FROM failure LEFT JOIN (FROM payment_rows WHERE payment_status = 'SUCCESS') rescue
        ON rescue.order_id = failure.order_id AND rescue.event_at > failure.event_at
        AND rescue.event_at <= failure.event_at + INTERVAL 24 HOURS
    QUALIFY row_number()
        OVER (PARTITION BY failure.order_id ORDER BY rescue.event_at, rescue.payment_method) = 1)
SELECT failed_method, wait IS NOT NULL AS recovered, rescue_method, count(*) AS orders,
    avg(wait) AS mean_seconds
FROM followed GROUP BY ALL
"""


def payment_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours when a payment method's failure ratio spikes above its prior 24-hour baseline."""
    return payments.detect_failure_spikes(read_events(spark, data_dir, PAYMENTS_TOPIC))


FAILURE_SPIKES_SQL = f"""{_WITH_PAYMENT_ROWS},
hourly AS (
    SELECT payment_method, date_trunc('hour', event_at) AS hour_start, count(*) AS settled,
        count(*) FILTER (payment_status = 'FAILED') AS failed
    FROM payment_rows WHERE payment_status IN ('SUCCESS', 'FAILED') GROUP BY ALL)
SELECT this.*, sum(past.failed) / sum(past.settled) AS baseline_ratio,
    (this.failed >= 3 AND this.failed * sum(past.settled) > 2 * sum(past.failed) * this.settled)
        IS true AS spike
FROM hourly this LEFT JOIN hourly past
    ON past.payment_method IS NOT DISTINCT FROM this.payment_method
    AND past.hour_start >= this.hour_start - INTERVAL 24 HOURS AND past.hour_start < this.hour_start
GROUP BY 1, 2, 3, 4
"""


def top_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users per day by total successful payment amount."""
    return payments.rank_top_customers(read_events(spark, data_dir, PAYMENTS_TOPIC))


TOP_CUSTOMERS_SQL = f"""{_WITH_PAYMENT_ROWS},
totals AS (
    SELECT date, user_id, count(*) AS payments, sum(payment_amount::VARCHAR::DECIMAL(38, 2)) AS paid
    FROM payment_rows
    WHERE payment_status = 'SUCCESS' AND user_id IS NOT NULL AND payment_amount IS NOT NULL
    GROUP BY ALL)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY paid DESC, user_id))::INT AS rank,
    user_id, payments, paid::DOUBLE AS paid_amount
FROM totals QUALIFY rank <= 10
"""
