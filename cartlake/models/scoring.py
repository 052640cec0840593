"""Shared helpers for the risk models: point-in-time features and logistic regression scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log1p

from cartlake.functions.times import MINUTE, time_bucket


def with_history_features(
    df: DataFrame, history: DataFrame, key: str, **conditions: Column
) -> DataFrame:
    """Add a column per condition with the log1p count of the key's prior ``history`` matches.

    Only minutes strictly before the row's own are counted, which prevents leakage from the row
    itself or the future. History is pre-aggregated by key and minute before the window sort.
    """
    minute = time_bucket("event_at", MINUTE).alias("minute")
    flags = history.select(
        key, minute, *[flag.alias(name) for name, flag in conditions.items()]
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_features = (
        flags.unionByName(df.select(key, minute), allowMissingColumns=True)
        .where(col(key).isNotNull())
        .groupBy(key, "minute")
        .agg(*[count_if(name).alias(name) for name in conditions])
        .withColumns(
            {name: log1p(F.sum(name).over(prior_window)) for name in conditions}
        )
    )
    joined = df.withColumn("minute", minute).join(
        history_features, [key, "minute"], "left"
    )
    return joined.fillna(0.0, list(conditions)).drop("minute")


def score(train_df: DataFrame, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fit on the boolean ``label`` of ``train_df`` and add its probability to ``df`` as ``score``.

    String features are categorical. Feature hashing avoids building a vocabulary, and null or
    unseen values carry no signal. If the training data lacks either class, every row gets the
    smoothed base rate.
    """
    num_examples, num_positives = train_df.agg(count("*"), count_if("label")).first()
    if num_positives in (0, num_examples):
        return df.withColumn("score", lit((num_positives + 1) / (num_examples + 2)))
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=4096
    )
    # This L2 penalty is a standard normal prior on each weight, so it weakens as the data grows.
    regression = LogisticRegression(
        regParam=1 / num_examples, standardization=False, tol=1e-4
    )
    labelled = train_df.withColumn("label", col("label").cast("double"))
    model = regression.fit(hasher.transform(labelled))
    scored = model.transform(hasher.transform(df))
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )
