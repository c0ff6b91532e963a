"""Estimate durations by action and department, to impute missing values and flag slow events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    lit,
    log1p,
    struct,
    try_divide,
)

from sheafmill.operators.skew import join_by_key
from sheafmill.session import materialize

MAX_USABLE_SECONDS = 86_400

# Smoothing weight: at this many events, an action's mean and the overall mean count equally.
_PRIOR_EVENTS = 50


@dataclass(frozen=True)
class DurationModel:
    """Model durations by the mean of ln(1 + seconds), which is robust to slow outliers.

    An unseen (action, department) pair falls back to the action's mean, which is shrunk
    towards the overall mean for rare actions.
    """

    pairs: DataFrame
    overall_mean: float

    @classmethod
    def fit(cls, flat_events: DataFrame) -> "DurationModel":
        """Fit the model in one pass over events with a duration between zero and one day."""
        valid_events = flat_events.filter(
            col("duration_seconds").between(0, MAX_USABLE_SECONDS)
        )
        pair_stats = materialize(
            valid_events.groupBy("action", "department").agg(
                count("*").alias("events"),
                F.sum(log1p("duration_seconds")).alias("log_sum"),
            )
        )
        overall_mean = pair_stats.select(
            try_divide(F.sum("log_sum"), F.sum("events"))
        ).first()[0]
        return cls(pair_stats, overall_mean or 0.0)

    def predict(self, flat_events: DataFrame) -> DataFrame:
        """Add `expected_seconds`, which is never null."""
        # Wrap the join keys in structs to make the joins null-safe.
        pair_key = struct("action", "department").alias("pair_key")
        action_key = struct("action").alias("action_key")
        pair_mean = col("log_sum") / col("events")
        prior_sum = _PRIOR_EVENTS * self.overall_mean
        action_mean = (F.sum("log_sum") + prior_sum) / (F.sum("events") + _PRIOR_EVENTS)

        scored = flat_events.select("*", pair_key, action_key)
        for means in (
            self.pairs.select(pair_key, pair_mean.alias("pair_mean")),
            self.pairs.groupBy(action_key).agg(action_mean.alias("action_mean")),
        ):
            scored = join_by_key(scored, means, means.columns[:1], "left")
        log_mean = coalesce("pair_mean", "action_mean", lit(self.overall_mean))
        return scored.select(
            *flat_events.columns, expm1(log_mean).alias("expected_seconds")
        )
