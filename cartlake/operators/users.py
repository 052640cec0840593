"""User analytics: profiles, active user counts, cohort retention and linked accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping_id,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)

from cartlake.functions.columns import count_equal, is_blank
from cartlake.operators.components import component_roots
from cartlake.operators.events import filter_timestamped_events
from cartlake.operators.sequences import with_group_total
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, USERS_TOPIC, Columns

USER_ATTRIBUTES = ("device_type", "platform", "location_country")
CUBE_DIMENSIONS = ("date", *USER_ATTRIBUTES)
USER_STATE_COLUMNS: Columns = {
    "user_id": "string",
    "last_seen": "timestamp",
    "last_login": "timestamp",
    **dict.fromkeys(USER_ATTRIBUTES, "string"),
    **{f"{attr}_at": "timestamp" for attr in USER_ATTRIBUTES},
    "date": "date",
}


def filter_user_events(events: DataFrame, *topics: str) -> DataFrame:
    """Return events with a user id and a valid timestamp, optionally limited to ``topics``."""
    return filter_timestamped_events(events, *topics).where(col("user_id").isNotNull())


def build_lifetime_summary(events: DataFrame) -> DataFrame:
    """Summarize each user's activity, orders, payments and top payment method across all topics.

    Each event is unpivoted into (fact, value) rows. Pre-aggregating those rows computes all the
    distinct counts in one scan and spreads a skewed user across many tasks.
    """

    def id_where(id_column: str, filter_column: str, value: str) -> Column:
        return when(col(filter_column) == value, col(id_column))

    distinct_facts = {
        "active_days": unix_date("date").cast("string"),
        "orders": id_where("order_id", "topic", ORDERS_TOPIC),
        "cancelled_orders": id_where("order_id", "order_status", "CANCELLED"),
        "successful_payments": id_where("payment_id", "payment_status", "SUCCESS"),
        "failed_payments": id_where("payment_id", "payment_status", "FAILED"),
    }
    facts = distinct_facts | {"method": col("payment_method")}
    fact_values = array(*facts.values())
    is_fact = {name: col("fact") == index for index, name in enumerate(facts)}
    method_sort_key = when(is_fact["method"], struct(-col("rows"), "value"))
    return (
        filter_user_events(events)
        .select("user_id", "event_at", posexplode(fact_values).alias("fact", "value"))
        .where(col("value").isNotNull())
        .groupBy("user_id", "fact", "value")
        .agg(
            count("*").alias("rows"),
            F.min("event_at").alias("first_seen"),
            F.max("event_at").alias("last_seen"),
        )
        .groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count_if(is_fact["active_days"]).alias("active_days"),
            F.sum(when(is_fact["active_days"], col("rows"))).alias("events"),
            *[
                count_if(is_fact[name]).alias(name)
                for name in distinct_facts
                if name != "active_days"
            ],
            F.min(method_sort_key)["value"].alias("usual_method"),
        )
    )


def get_latest_user_states(events: DataFrame) -> DataFrame:
    """Return each user's last activity, last login and latest non-null attributes with times."""
    event_at = col("event_at")
    return combine_user_states(
        filter_user_events(events, USERS_TOPIC).withColumns(
            {
                "last_seen": event_at,
                "last_login": when(col("event_type") == "USER_LOGIN", event_at),
                **{
                    f"{attr}_at": when(isnotnull(attr), event_at)
                    for attr in USER_ATTRIBUTES
                },
            }
        )
    )


def combine_user_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one row per user, breaking timestamp ties by the greatest value."""
    latest_values = {
        attr: F.max(struct(f"{attr}_at", attr)) for attr in USER_ATTRIBUTES
    }
    return states.groupBy("user_id").agg(
        F.max("last_seen").alias("last_seen"),
        F.max("last_login").alias("last_login"),
        *[value[attr].alias(attr) for attr, value in latest_values.items()],
        *[
            value[f"{attr}_at"].alias(f"{attr}_at")
            for attr, value in latest_values.items()
        ],
        F.max("date").alias("date"),
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each registration cohort that is active, by days since registration."""
    registered = bool_or(col("event_type") == "USER_REGISTERED")
    cohort_date = F.min(when(col("registered"), col("date")))
    cohort_size = F.max(when(col("day_offset") == 0, col("active_users")))
    return (
        filter_user_events(events, USERS_TOPIC)
        .groupBy("user_id", "date")
        .agg(registered.alias("registered"))
        .withColumn("cohort_date", cohort_date.over(Window.partitionBy("user_id")))
        .where(col("date") >= col("cohort_date"))
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("day_offset"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_date",
            "day_offset",
            cohort_size.over(Window.partitionBy("cohort_date")).alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def compute_rolling_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Compute exact DAU, rolling WAU, new users and stickiness (DAU / WAU) for each date.

    An active day counts a user in the rolling total until their next active day or for ``days``,
    whichever is shorter. These spans never overlap, so they can be summed without exploding each
    user-day into seven windows.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    span = least(datediff(lead("date").over(user_window), "date"), lit(days))
    is_same_day = col("age") == 0
    return (
        filter_user_events(events, USERS_TOPIC)
        .select("user_id", "date")
        .distinct()
        .select(
            "date",
            span.alias("span"),
            lag("date").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("date", "span")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
        .withColumn("age", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.sum(when(is_same_day, col("users"))).alias("daily_users"),
            F.sum("users").alias("weekly_users"),
            F.sum(when(is_same_day, col("new_users"))).alias("new_users"),
        )
        .where(col("daily_users").isNotNull())
        .withColumn("stickiness", col("daily_users") / col("weekly_users"))
    )


def build_activity_cube(events: DataFrame) -> DataFrame:
    """Build a cube of events, logins and exact distinct users by date, device, platform, country.

    ``level`` is the grouping id: it has a bit set for each rolled-up dimension, which distinguishes
    subtotals from null values. Events are pre-aggregated to one row per user and cell, so far fewer
    rows are expanded into the 16 grouping sets.
    """
    return (
        filter_timestamped_events(events, USERS_TOPIC)
        .groupBy(*CUBE_DIMENSIONS, "user_id")
        .agg(
            count("*").alias("events"),
            count_equal("event_type", "USER_LOGIN").alias("logins"),
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("events").alias("events"),
            F.sum("logins").alias("logins"),
            count_distinct("user_id").alias("users"),
        )
        .select("level", *CUBE_DIMENSIONS, "events", "logins", "users")
    )


def find_linked_accounts(events: DataFrame) -> DataFrame:
    """Find connected components of users linked by placing or paying for the same orders.

    ``group_id`` is the component's smallest user id. Each user on an order gets one edge to that
    order's smallest user id, which yields the same components as linking all pairs.
    """
    order_users = (
        events.where(col("topic").isin(ORDERS_TOPIC, PAYMENTS_TOPIC))
        .where(~is_blank("user_id") & ~is_blank("order_id"))
        .select("order_id", "user_id")
        .distinct()
    )
    edges = with_group_total(order_users, "order_id", "user_id", F.min, col("user_id"))
    roots = component_roots(
        edges.select(col("user_id").alias("a"), col("total").alias("b"))
    )
    user_groups = (
        order_users.select("user_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("group_id"))
    )
    with_sizes = with_group_total(user_groups, "group_id", "user_id", F.sum, lit(1))
    return with_sizes.select("user_id", "group_id", col("total").alias("group_size"))
