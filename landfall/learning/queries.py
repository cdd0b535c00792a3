"""Predefined queries that run each model on an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.defaults import YEAR
from landfall.learning import forecasting, imputation, seasons, stays, trends
from landfall.periods import Period
from landfall.plans.cleaning import clean
from landfall.sources.inputs import Inputs

FORECAST_HISTORY = Period(date(YEAR, 1, 1), date(YEAR, 12, 3))
HOLDOUT_START_DATE = date(YEAR, 11, 1)


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(Inputs(spark, data_dir).read("raw_arrivals"), "admnum")


def project_city_temperatures(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Estimate each station's warming trend and project its monthly temperatures to `year`."""
    return trends.project_temperatures(
        Inputs(spark, data_dir).read("city_temperatures"), year
    )


def forecast_port_arrivals(
    spark: SparkSession,
    data_dir: str,
    history: Period = FORECAST_HISTORY,
    horizon: int = 28,
) -> DataFrame:
    """Return forecast and actual arrivals per port for the `horizon` days after `history`."""
    ports = Inputs(spark, data_dir).read("ports")
    forecasts = forecasting.forecast_ports(
        _arrivals(spark, data_dir), ports, history, horizon
    )
    return forecasts.drop("converged")


def predict_stay_length(
    spark: SparkSession, data_dir: str, cutoff_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return predicted and actual stay lengths for arrivals on or after `cutoff_date`."""
    predictions = stays.predict_stays(_arrivals(spark, data_dir), cutoff_date)
    return predictions.select(
        "admnum", "arrival_date", "visatype", "stay_days", "predicted_days"
    )


def impute_visa_category(
    spark: SparkSession, data_dir: str, cutoff_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the visa category of each arrival outside the training set."""
    predictions = imputation.impute_visa_category(
        _arrivals(spark, data_dir), cutoff_date
    )
    return predictions.select(
        "admnum", "arrival_date", "visatype", "visa_category", "predicted_category"
    )


def cluster_port_seasons(
    spark: SparkSession, data_dir: str, year: int = YEAR, min_arrivals: int = 50
) -> DataFrame:
    """Group ports with at least `min_arrivals` in `year` into four clusters by seasonality."""
    ports = Inputs(spark, data_dir).read("ports")
    return seasons.cluster_seasons(
        _arrivals(spark, data_dir), ports, year, min_arrivals
    )
