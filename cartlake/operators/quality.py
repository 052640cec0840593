"""Data quality and message delivery checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    isnull,
    lag,
    length,
    lit,
    posexplode,
    to_date,
    when,
)

from cartlake.functions.columns import is_blank
from cartlake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    parse_instant,
    seconds_between,
    time_bucket,
)
from cartlake.operators.events import (
    event_amount,
    filter_subscribed,
    filter_timestamped_events,
)
from cartlake.operators.percentiles import compute_exact_percentiles
from cartlake.schemas import (
    ORDER_STATUSES,
    ORDERS_TOPIC,
    PAYMENT_STATUSES,
    PAYMENTS_TOPIC,
    TOPIC_FIELDS,
    USER_EVENT_TYPES,
    USERS_TOPIC,
)

_DECLARED_FIELDS = [
    [topic, *field]
    for topic, fields in TOPIC_FIELDS.items()
    for field in fields.items()
]


def profile_columns(events: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per topic and declared column.

    String columns also get an empty count and a maximum length. All columns are unpivoted and
    counted in a single scan.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    topic, name, data_type = (lit(_DECLARED_FIELDS)[col("column")][i] for i in range(3))
    is_string = data_type == "string"
    return (
        _unpivot_fields(events)
        .groupBy("column", "value")
        .agg(F.sum("weight").alias("rows"))
        .groupBy("column")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(isnull("value")).alias("null_count"),
            count("value").alias("distinct_count"),
            count_rows_where(col("value") == "").alias("empty_count"),
            F.max(length("value")).alias("max_length"),
        )
        .select(
            topic.alias("topic"),
            name.alias("column_name"),
            "row_count",
            "null_count",
            "distinct_count",
            when(is_string, col("empty_count")).alias("empty_count"),
            when(is_string, col("max_length")).alias("max_length"),
        )
    )


def count_rule_violations(events: DataFrame) -> DataFrame:
    """Count checked events and violations per topic, landing date and rule."""
    is_order = col("topic") == ORDERS_TOPIC
    is_payment = col("topic") == PAYMENTS_TOPIC
    is_known_code = (
        when(is_order, col("order_status").isin(*ORDER_STATUSES))
        .when(is_payment, col("payment_status").isin(*PAYMENT_STATUSES))
        .otherwise(col("event_type").isin(*USER_EVENT_TYPES))
    )
    expected_type = when(is_order, concat(lit("ORDER_"), "order_status")).otherwise(
        concat(lit("PAYMENT_"), "payment_status")
    )
    is_missing_id = (
        is_blank("event_id")
        | is_blank("user_id")
        | ((is_order | is_payment) & is_blank("order_id"))
        | (is_payment & is_blank("payment_id"))
    )
    # Each rule maps to the condition a valid event satisfies. A null result counts as a violation.
    common_rules = {
        "missing_id": ~is_missing_id,
        "bad_time": parse_instant(col("event_time")).isNotNull(),
        "unknown_code": is_known_code,
    }
    transaction_rules = {
        "type_mismatch": col("event_type") == expected_type,
        "bad_amount": event_amount() > 0,
    }
    rules = common_rules | transaction_rules
    return (
        events.groupBy("topic", to_date("landed_at").alias("landed_date"))
        .agg(
            count("*").alias("checked"),
            *[
                count_if(~is_valid.eqNullSafe(True)).alias(rule)
                for rule, is_valid in rules.items()
            ],
        )
        .unpivot(["topic", "landed_date", "checked"], list(rules), "rule", "violations")
        .where((col("topic") != USERS_TOPIC) | col("rule").isin(*common_rules))
        .select("topic", "landed_date", "rule", "checked", "violations")
    )


def compute_arrival_delays(events: DataFrame) -> DataFrame:
    """Compute early and late arrival counts and delay percentiles per topic and event date.

    The percentiles are exact and in seconds. They indicate the lookback window a refresh needs.
    """
    delays = filter_timestamped_events(events).withColumn(
        "delay", micros_between("event_at", "landed_at")
    )
    count_conditions = {
        "events": lit(True),
        "early": col("delay") < 0,
        "over_one_hour": col("delay") > HOUR,
        "later_date": to_date("landed_at") > col("date"),
    }
    return compute_exact_percentiles(
        delays, ["topic", "date"], "delay", [50, 99, 100], **count_conditions
    ).select(
        "topic",
        "date",
        *count_conditions,
        (col("p50") / SECOND).alias("p50_delay"),
        (col("p99") / SECOND).alias("p99_delay"),
        (col("p100") / SECOND).alias("max_delay"),
    )


def find_message_gaps(
    messages: DataFrame, gap_threshold: int = 30 * MINUTE
) -> DataFrame:
    """Find long gaps between a topic's messages, which can indicate a stalled producer.

    A gap longer than ``gap_threshold`` microseconds cannot fit inside a time bucket of that size,
    so only each bucket's first and last arrival need to be sorted.
    """
    topic_window = Window.partitionBy("topic").orderBy("slice")
    return (
        filter_subscribed(messages)
        .groupBy("topic", time_bucket("arrived_at", gap_threshold).alias("slice"))
        .agg(
            F.min("arrived_at").alias("gap_end"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .select(
            "topic",
            lag("last_arrival").over(topic_window).alias("gap_start"),
            "gap_end",
        )
        .where(micros_between("gap_start", "gap_end") > gap_threshold)
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def _unpivot_fields(events: DataFrame) -> DataFrame:
    """Unpivot to one row of weight 1 per event and field; ``column`` indexes ``_DECLARED_FIELDS``.

    Every column also gets a zero-weight placeholder row, so topics without events still appear.
    """
    column_ids = events.sparkSession.range(len(_DECLARED_FIELDS), numPartitions=1)
    field_values = column_ids.selectExpr(
        "int(id) AS column", "string(NULL) AS value", "0 AS weight"
    )
    column_offset = 0
    for topic, fields in TOPIC_FIELDS.items():
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        string_values = [
            col(name) if data_type == "string" else (col(name) + 0).cast("string")
            for name, data_type in fields.items()
        ]
        unpivoted = events.where(col("topic") == topic).select(
            posexplode(array(*string_values))
        )
        field_values = field_values.union(
            unpivoted.select(col("pos") + column_offset, "col", lit(1))
        )
        column_offset += len(fields)
    return field_values
