"""Predict the probability that a route runs late in a given hour."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, struct, try_divide

from tramlake.functions.routes import is_known_route
from tramlake.functions.times import hour_of_day, is_weekend, utc_date
from tramlake.models.features import WEATHER_DEFAULTS
from tramlake.operators.frames import union_all
from tramlake.operators.weather import hourly_weather
from tramlake.periods import midnight
from tramlake.session import checkpoint

log = logging.getLogger(__name__)

HIGH_DELAY_SECONDS = 120

_ROUTE_FEATURES = ("delay_excess", "late_excess", "speed_excess")
_NUMERIC_FEATURES = (
    *_ROUTE_FEATURES,
    "is_weekend",
    "wetness",
    "temperature_c",
    "wind_speed_ms",
)

# Smooth route features with this many pseudo-observations, so routes with little history shrink to the network mean.
_PRIOR_OBSERVATIONS = 10


def add_time_weather_features(route_hours_df: DataFrame) -> DataFrame:
    """Add time and weather features to route-hours that have observed or forecast weather columns."""
    return route_hours_df.fillna(WEATHER_DEFAULTS).withColumns(
        {
            "hour_of_day": hour_of_day("hour_ts"),
            "is_weekend": is_weekend(utc_date("hour_ts")),
            "wetness": log1p(greatest("precipitation_mm", lit(0.0))),
        }
    )


def build_delay_examples(
    performance_df: DataFrame,
    weather_df: DataFrame,
    threshold: int = HIGH_DELAY_SECONDS,
) -> DataFrame:
    """Return known routes' hours that have delay data, with the ``high_delay`` label and time and weather features."""
    return add_time_weather_features(
        performance_df.filter(is_known_route() & col("avg_delay_seconds").isNotNull())
        .select("hour_ts", "route_id", "avg_delay_seconds")
        .withColumn("high_delay", col("avg_delay_seconds") > threshold)
        .join(hourly_weather(weather_df), "hour_ts", "left")
    )


def _compute_route_features(examples_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Compute each route's smoothed deviation from the network mean for delay, share of late hours and speed."""
    is_late = col("high_delay").cast("int").alias("late_excess")
    observations_df = union_all(
        [
            examples_df.select(
                "route_id", col("avg_delay_seconds").alias("delay_excess"), is_late
            ),
            reports_df.select(
                "route_id", col("speed").cast("double").alias("speed_excess")
            ),
        ]
    )
    sums = [
        struct(F.sum(name).alias("total"), F.count(name).alias("n")).alias(name)
        for name in _ROUTE_FEATURES
    ]
    route_totals_df = checkpoint(observations_df.groupBy("route_id").agg(*sums))
    means = [
        try_divide(F.sum(f"{name}.total"), F.sum(f"{name}.n")).alias(name)
        for name in _ROUTE_FEATURES
    ]
    network_means = route_totals_df.agg(*means).first()

    def smoothed_excess(name: str) -> Column:
        total = col(f"{name}.total")
        count = col(f"{name}.n")
        return (
            (total - count * network_means[name]) / (count + _PRIOR_OBSERVATIONS)
        ).alias(name)

    return route_totals_df.select("route_id", *map(smoothed_excess, _ROUTE_FEATURES))


def _join_route_features(examples_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Left join the route features, defaulting routes with no history to zero (the network average)."""
    return examples_df.join(features_df, "route_id", "left").fillna(
        0, list(_ROUTE_FEATURES)
    )


@dataclass(frozen=True)
class DelayRiskModel:
    """A logistic regression pipeline and the per-route delay and speed features computed at training time."""

    classifier: PipelineModel
    route_records: DataFrame

    @classmethod
    def train(cls, examples_df: DataFrame, reports_df: DataFrame) -> "DelayRiskModel":
        """Fit on the output of :func:`build_delay_examples` and route-matched position reports from the same period."""
        features_df = _compute_route_features(examples_df, reports_df)
        stages = [
            OneHotEncoder(
                inputCol="hour_of_day", outputCol="hour", handleInvalid="keep"
            ),
            VectorAssembler(
                inputCols=["hour", *_NUMERIC_FEATURES], outputCol="features"
            ),
            LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
        ]
        train_df = _join_route_features(examples_df, features_df).withColumn(
            "label", col("high_delay").cast("double")
        )
        return cls(Pipeline(stages=stages).fit(checkpoint(train_df)), features_df)

    def score(self, examples_df: DataFrame) -> DataFrame:
        scored_df = self.classifier.transform(
            _join_route_features(examples_df, self.route_records)
        )
        return scored_df.select(
            *examples_df.columns,
            vector_to_array(col("probability"))[1].alias("risk_score"),
        )

    def save(self, path: str) -> None:
        self.classifier.save(f"{path}/classifier")
        self.route_records.write.parquet(f"{path}/route_records")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayRiskModel":
        return cls(
            PipelineModel.load(f"{path}/classifier"),
            spark.read.parquet(f"{path}/route_records"),
        )


def train_and_score(
    train_df: DataFrame,
    reports_df: DataFrame,
    route_hours_df: DataFrame,
    model_path: str,
) -> DataFrame:
    """Train, save and reload a model, then use it to add ``risk_score``. With no training data, every score is 0.5."""
    if train_df.isEmpty():
        return route_hours_df.withColumn("risk_score", lit(0.5))
    DelayRiskModel.train(train_df, reports_df).save(model_path)
    return DelayRiskModel.load(train_df.sparkSession, model_path).score(route_hours_df)


def delay_risk_scores(
    performance_df: DataFrame,
    weather_df: DataFrame,
    reports_df: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Train on data before ``cutoff``, save the model and score every route-hour from ``cutoff`` onwards."""
    examples_df = checkpoint(build_delay_examples(performance_df, weather_df))
    is_train = col("hour_ts") < midnight(cutoff)
    train_reports_df = reports_df.filter(col("recorded_at") < midnight(cutoff))
    scored_df = train_and_score(
        examples_df.filter(is_train),
        train_reports_df,
        examples_df.filter(~is_train),
        model_path,
    )
    log.info(
        "Delay risk from %s on: area under the ROC curve %.3f",
        cutoff,
        area_under_roc(scored_df),
    )
    return scored_df.select("hour_ts", "route_id", "high_delay", "risk_score")


def area_under_roc(scored_df: DataFrame) -> float:
    """Return the ROC AUC: the probability that a late hour scores higher than an on-time hour."""
    labelled_df = scored_df.select(
        "risk_score", col("high_delay").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="risk_score").evaluate(
        labelled_df
    )
