"""Prediction of a visitor's length of stay from features known at arrival."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    percentile,
    when,
)

from landfall.functions.numbers import floor_to_multiple
from landfall.operators import quantiles
from landfall.operators.joins import join_lookup
from landfall.runtime.scratch import materialize, materialize_all, temporary_folder

MAX_STAY_DAYS = 365

# Grouping columns for the baseline median stay, most informative first.
_VISA_CLASS_COLUMNS = ("visatype", "visa_category")
# Features that scale the baseline up or down.
_FEATURE_COLUMNS = ("country_code", "age_band")
_MIN_STAYS_FOR_MEDIAN = 10
# Pseudo-count of zero-residual stays that shrinks each feature effect towards zero.
_SHRINKAGE = 10


def stay_days() -> Column:
    """Return the stay length in days, or null if the stay is open or outside 0 to 365 days."""
    days = datediff("departure_date", "arrival_date")
    return when(days.between(0, MAX_STAY_DAYS), days)


def _with_features(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn("age_band", floor_to_multiple(col("age"), 5))


@dataclass(frozen=True)
class StayModel:
    """A stay length model that scales the visa class median by country and age factors.

    `tables` maps each visa class and feature column to a lookup table of values and model terms.
    """

    tables: dict[str, DataFrame]
    overall_median: float

    @classmethod
    def fit(cls, arrivals: DataFrame) -> "StayModel":
        """Fit the model on cleaned arrivals with a non-null `stay_days`."""
        spark = arrivals.sparkSession
        stays = (
            _with_features(arrivals)
            .withColumn("days", stay_days())
            .dropna(subset=["days"])
        )
        stays = stays.withColumn("log_days", log1p("days"))
        median_keys = [*_VISA_CLASS_COLUMNS, "days"]
        effect_keys = [_VISA_CLASS_COLUMNS[0], *_FEATURE_COLUMNS]
        grouped = stays.groupingSets(
            [median_keys, effect_keys], *median_keys, *_FEATURE_COLUMNS
        )
        summary = grouped.agg(
            F.count("*").alias("frequency"), F.sum("log_days").alias("log_days")
        )
        with temporary_folder(spark, "stays") as temp_dir:
            summary = materialize(summary, temp_dir)
            has_days = col("days").isNotNull()
            terms = [
                _compute_medians(summary.filter(has_days), c)
                for c in _VISA_CLASS_COLUMNS
            ]
            terms += [
                _estimate_feature_effects(summary.filter(~has_days), c)
                for c in _FEATURE_COLUMNS
            ]
            tables = materialize_all(*terms)
            median = summary.select(percentile("days", 0.5, col("frequency"))).first()[
                0
            ]
        return cls(
            dict(zip((*_VISA_CLASS_COLUMNS, *_FEATURE_COLUMNS), tables)), median or 0.0
        )

    def predict(self, arrivals: DataFrame) -> DataFrame:
        """Add `predicted_days`, falling back to the remaining terms for null or unseen values."""
        df = _with_features(arrivals)
        for column, table in self.tables.items():
            df = join_lookup(df, table.toDF(column, f"_{column}_term"), column, "left")
        baseline = coalesce(
            *(f"_{c}_term" for c in _VISA_CLASS_COLUMNS), lit(self.overall_median)
        )
        log_factor = sum(coalesce(f"_{c}_term", lit(0.0)) for c in _FEATURE_COLUMNS)
        prediction = greatest((baseline + 1) * exp(log_factor) - 1, lit(0.0))
        return df.select(*arrivals.columns, prediction.alias("predicted_days"))


def _compute_medians(stay_counts: DataFrame, group_col: str) -> DataFrame:
    histogram = stay_counts.groupBy(group_col, "days").agg(
        F.sum("frequency").alias("frequency")
    )
    cumulative = quantiles.with_cumulative_counts(histogram, [group_col], "days")
    eligible = cumulative.filter(col("in_group") >= _MIN_STAYS_FOR_MEDIAN)
    return eligible.groupBy(group_col).agg(quantiles.median("days").alias("median"))


def _estimate_feature_effects(summary: DataFrame, feature_col: str) -> DataFrame:
    """Estimate each value's mean log-stay residual from the visa type mean, with shrinkage."""
    count = F.sum("frequency")
    means = summary.groupBy(_VISA_CLASS_COLUMNS[0]).agg(
        (F.sum("log_days") / count).alias("usual")
    )
    residual_sum = F.sum(col("log_days") - col("usual") * col("frequency"))
    effect = (residual_sum / (count + _SHRINKAGE)).alias("effect")
    return summary.join(means, _VISA_CLASS_COLUMNS[0]).groupBy(feature_col).agg(effect)


def predict_stays(arrivals: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on arrivals before `cutoff_date`; return the rest with `stay_days` and a prediction."""
    is_holdout = col("arrival_date") >= cutoff_date
    model = StayModel.fit(arrivals.filter(~is_holdout))
    return model.predict(
        arrivals.filter(is_holdout).withColumn("stay_days", stay_days())
    )
