"""Queries that publish messages from scenario templates and typed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnull, map_values, size

from cartlake.functions.columns import extract_struct_fields, evaluate_once
from cartlake.functions.strict_json import parse_fields
from cartlake.operators import templates
from cartlake.operators.events import with_fields
from cartlake.plans import publishing
from cartlake.queries.sql_inputs import json_object_sql
from cartlake.session import new_scratch_path
from cartlake.sources.dataset import read_events, read_table
from cartlake.sources.lake import Lake
from cartlake.sources.topics import open_log


def template_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten scenario templates to one row per event, quarantining unparseable documents."""
    documents = read_table(spark, data_dir, "template_documents")
    return templates.extract_event_fields(
        publishing.load_templates(Lake.scratch(spark), documents, "export")
    )


TEMPLATE_EVENTS_SQL = f"""
WITH arrays AS (
    SELECT template_id, member.key AS topic, member.value::JSON[] AS items
    FROM template_documents, json_each({json_object_sql("body")}) member
    WHERE json_type(member.value) = 'ARRAY'),
items AS (
    SELECT template_id, topic, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
    FROM arrays)
SELECT template_id, topic, position, item ->> 'event_id' AS event_id,
    item ->> 'event_type' AS event_type, item ->> 'event_time' AS event_time,
    item ->> 'user_id' AS user_id, item ->> 'order_id' AS order_id,
    TRY_CAST((item -> 'order_amount')::VARCHAR AS DOUBLE) AS order_amount,
    TRY_CAST((item -> 'payment_amount')::VARCHAR AS DOUBLE) AS payment_amount,
    len(json_keys(item))::INT AS key_count
FROM items WHERE json_type(item) = 'OBJECT'
"""


def template_replay_stamped(
    spark: SparkSession,
    data_dir: str,
    clock: str | None = "2026-02-01T08:30:00.250000Z",
) -> DataFrame:
    """Replay each template event five times and return the generated IDs and timestamps."""
    log = open_log(spark, new_scratch_path(spark))
    publishing.replay_templates(
        read_table(spark, data_dir, "template_documents"), log, clock=clock
    )
    generated_fields = (
        "event_id",
        "trace_id",
        "event_time",
        *templates.OPTIONAL_TIME_FIELDS,
    )
    output_fields = dict.fromkeys(
        (*generated_fields, "event_type", "user_id"), "string"
    )
    return (
        with_fields(log.read(topics=()), output_fields)
        .withColumn(
            "place",
            evaluate_once(parse_fields(col("key"), templates.REPLAY_KEY_COLUMNS)),
        )
        .select(
            "place.template_id",
            "topic",
            "place.position",
            "place.cycle",
            *output_fields,
        )
    )


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every typed event as JSON, then read back and decode the messages."""
    log = open_log(spark, new_scratch_path(spark))
    publishing.publish_events(read_events(spark, data_dir), log)
    event = col("event")
    amount = coalesce(event["order_amount"], event["payment_amount"])
    return (
        log.read()
        .withColumn("event", evaluate_once(from_json("payload", "map<string, string>")))
        .select(
            "topic",
            "payload",
            *extract_struct_fields(
                "event", "event_id", "event_time", "user_id", "failure_reason"
            ),
            amount.cast("double").alias("amount"),
            size(event).alias("key_count"),
            size(F.filter(map_values(event), isnull)).alias("null_keys"),
        )
    )
