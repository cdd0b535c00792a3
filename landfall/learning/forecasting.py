"""Daily arrival forecasts for each port."""

import logging
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, lit, median

from landfall.analytics.common import count_arrivals
from landfall.learning import seasonal_fit
from landfall.operators.joins import join_lookup
from landfall.periods import Period
from landfall.runtime.scratch import materialize, materialize_counted
from landfall.runtime.tasks import ship_package
from landfall.schemas import BOOLEAN, DOUBLE, INT, TEXT, schema_of

log = logging.getLogger(__name__)

_FORECAST_SCHEMA = schema_of(
    port_code=TEXT, day=INT, forecast=DOUBLE, converged=BOOLEAN
)


def forecast_ports(
    arrivals: DataFrame, ports: DataFrame, history: Period, horizon: int = 28
) -> DataFrame:
    """Forecast arrivals for the `horizon` days after `history`, alongside the `actual` counts.

    Each port in `ports` with arrivals in `history` is fitted with a Poisson regression on annual
    and semiannual Fourier terms, using the weekday profile of all ports as exposure. Coefficients
    are regularized, so a low-volume port is forecast close to its mean. Any fixed cycle in the
    residuals is extrapolated. Fits that have not `converged` log a warning and fall back to the
    port's mean level. Each group has at most one row per day, regardless of the port's volume.
    """
    full_period = Period(history.first, history.last + timedelta(horizon))
    in_period = arrivals.filter(full_period.holds_day_number(col("arrdate")))
    matched = join_lookup(
        in_period, ports.select("port_code"), "port_code", "left_semi"
    )
    day = datediff("arrival_date", lit(history.first)).alias("day")
    daily_counts = materialize(count_arrivals(matched, "port_code", day))
    train_df = daily_counts.filter(col("day") < len(history))
    weekday_profile = _compute_weekday_profile(train_df)
    history_days = len(history)

    def forecast_group(port_counts: pa.Table) -> pa.Table:
        return seasonal_fit.forecast_port(
            port_counts, weekday_profile, history_days, horizon
        )

    num_partitions = daily_counts.sparkSession.sparkContext.defaultParallelism
    by_port = train_df.repartition(num_partitions, "port_code").groupBy("port_code")
    ship_package(daily_counts.sparkSession)
    forecasts, num_unconverged_rows = materialize_counted(
        by_port.applyInArrow(forecast_group, _FORECAST_SCHEMA),
        condition=~col("converged"),
    )
    if num_unconverged_rows:
        log.warning(
            "the seasonal fit of %d ports did not converge",
            num_unconverged_rows // horizon,
        )
    return forecasts.join(daily_counts, ["port_code", "day"], "left").select(
        "port_code",
        date_add(lit(history.first), "day").alias("forecast_date"),
        coalesce("arrivals", lit(0)).alias("actual"),
        "forecast",
        "converged",
    )


def _compute_weekday_profile(daily_counts: DataFrame) -> list[float]:
    """Return median total arrivals per weekday. The median is robust to days with partial data."""
    totals = daily_counts.groupBy("day").agg(F.sum("arrivals").alias("arrivals"))
    medians = dict(totals.groupBy(col("day") % 7).agg(median("arrivals")).collect())
    return [medians.get(weekday, 0.5) for weekday in range(7)]
