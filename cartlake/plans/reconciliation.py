"""Reconcile event counts across layers to detect data loss."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    when,
    zeroifnull,
)

from cartlake.functions.columns import is_blank
from cartlake.operators.events import decode, with_event_time
from cartlake.operators.gold import SUMMARIES
from cartlake.operators.silver import get_repaired_events
from cartlake.plans.repairs import released_table
from cartlake.plans.serving import read_gold
from cartlake.sources.lake import Lake

_COUNT_COLUMNS = (
    "bronze_lines",
    "quarantined_lines",
    "silver_rows",
    "gold_events",
    "repeated_ids",
)


def reconcile(lake: Lake, raw_lines: DataFrame) -> DataFrame:
    """Count events by topic and event date in every layer. The date is null if unparseable.

    ``balanced`` is true when the raw count equals silver plus quarantine, and gold matches silver.
    ``repeated_ids`` is the number of silver rows that are redeliveries. Lines released from
    quarantine are counted under their repaired date.
    """

    def agg_by_topic_date(rows: DataFrame, **aggs: Column) -> DataFrame:
        return rows.groupBy("topic", "date").agg(
            *[c.alias(name) for name, c in aggs.items()]
        )

    def with_event_date(lines: DataFrame) -> DataFrame:
        return with_event_time(decode(lines, ["event_time"]))

    event_id = when(~is_blank("event_id"), col("event_id"))
    layer_counts = [
        agg_by_topic_date(with_event_date(raw_lines), bronze_lines=count("*")),
        agg_by_topic_date(
            with_event_date(lake.quarantine.read()), quarantined_lines=count("*")
        ),
        agg_by_topic_date(
            lake.silver.read(),
            silver_rows=count("*"),
            repeated_ids=count(event_id) - count_distinct(event_id),
        ),
    ]
    if released_table(lake).exists():
        released = released_table(lake).read()
        negated_count = -count("*")
        layer_counts.append(
            agg_by_topic_date(
                with_event_date(released),
                bronze_lines=negated_count,
                quarantined_lines=negated_count,
            )
        )
        layer_counts.append(
            agg_by_topic_date(get_repaired_events(released), bronze_lines=count("*"))
        )
    for summary in SUMMARIES:
        gold = read_gold(lake, summary).withColumn("topic", lit(summary.topic))
        layer_counts.append(
            agg_by_topic_date(gold, gold_events=F.sum(summary.event_count))
        )

    all_counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), layer_counts
    )
    totals = agg_by_topic_date(
        all_counts, **{name: zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS}
    )
    balanced_expr = (
        "bronze_lines = silver_rows + quarantined_lines AND gold_events = silver_rows"
    )
    return totals.withColumn("balanced", expr(balanced_expr))
