"""Abuse detection for the outlet, a second storefront whose three topics share one table."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.models.anomalies import rank_anomalous_days
from cartlake.operators.abuse import detect_abuse_episodes
from cartlake.sources.dataset import read_outlet_events


def outlet_abuse_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of bot activity, account takeover and card testing per outlet account."""
    return detect_abuse_episodes(read_outlet_events(spark, data_dir))


def outlet_unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the outlet's user-days by anomaly score to surface abuse that no rule covers."""
    return rank_anomalous_days(read_outlet_events(spark, data_dir))
