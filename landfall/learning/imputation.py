"""Imputation of missing visa categories."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    datediff,
    floor,
    lit,
    log,
    log2,
    struct,
    trim,
    upper,
    when,
)

from landfall.functions.codes import VISA_CATEGORIES
from landfall.functions.numbers import floor_to_multiple
from landfall.operators.joins import join_lookup
from landfall.runtime.scratch import materialize

# Pseudo-count added to each class, distributed according to the overall feature frequencies.
_SMOOTHING = 20


@dataclass(frozen=True)
class NaiveBayes:
    """A categorical naive Bayes classifier with uniform class priors.

    The model is stored as a DataFrame of counts, so feature cardinality is not limited.
    """

    classes: Sequence[str]
    features: Mapping[str, Column]
    evidence: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        classes: Sequence[str],
        features: Mapping[str, Column],
    ) -> "NaiveBayes":
        """Fit the model by counting rows per class and feature value in a single pass."""
        count_exprs = [count_if(col(label_col) == label) for label in classes]
        grouped = df.withColumns(dict(features)).groupingSets(
            [[f] for f in features], *features
        )
        counts = materialize(grouped.agg(array(*count_exprs).alias("counts")))
        count_cols = [col("counts")[index] for index in range(len(classes))]
        sizes = [
            (n or 0) / len(features)
            for n in counts.select(*map(F.sum, count_cols)).first()
        ]
        marginal_prob = sum(count_cols) / max(sum(sizes), 1)
        log_likelihoods = [
            log((count + _SMOOTHING * marginal_prob) / (size + _SMOOTHING))
            for count, size in zip(count_cols, sizes)
        ]
        return cls(
            classes, features, counts.withColumn("evidence", array(*log_likelihoods))
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most likely class as `output_col`, ignoring null and unseen feature values."""
        scored = df.withColumns(dict(self.features))
        for feature in self.features:
            lookup = self.evidence.select(
                feature, col("evidence").alias(f"_by_{feature}")
            )
            scored = join_lookup(scored, lookup, feature, "left")
        scores = []
        for index, label in enumerate(self.classes):
            terms = [coalesce(col(f"_by_{f}")[index], lit(0.0)) for f in self.features]
            scores.append(struct(sum(terms).alias("score"), lit(label).alias("label")))
        return scored.select(
            *df.columns, array_max(array(*scores))["label"].alias(output_col)
        )


def impute_visa_category(arrivals: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the arrivals outside the training set, with a `predicted_category` column.

    The model is trained on labeled arrivals before `cutoff_date`. Later labeled arrivals are also
    scored, without using their labels, and serve as a holdout set for evaluating the imputation.
    """
    classes = list(VISA_CATEGORIES.values())
    stay_days = datediff("departure_date", "arrival_date")
    features = {
        "_visatype": upper(trim("visatype")),
        "_age": floor_to_multiple(col("age"), 5),
        "_stay": when(stay_days >= 0, floor(log2(stay_days + 1))),
        "_country": col("country_code"),
        "_mode": col("mode"),
    }
    is_before_cutoff = (col("arrival_date") < cutoff_date).eqNullSafe(True)
    is_training_row = is_before_cutoff & col("visa_category").isin(classes)
    model = NaiveBayes.fit(
        arrivals.filter(is_training_row), "visa_category", classes, features
    )
    return model.predict(arrivals.filter(~is_training_row), "predicted_category")
