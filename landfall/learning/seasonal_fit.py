"""Executor-side fitting of a seasonal model to one port's daily counts."""

import numpy as np
import pyarrow as pa

_DAYS_IN_YEAR = 365.25
# Prior standard deviations, in log arrivals: intercept, annual, semiannual and weekday terms.
_PRIOR_STDDEVS = np.array([np.inf, 0.35, 0.35, 0.15, 0.15, *[0.05] * 7])
# Assume a port opened late if more than this many active days were expected before its first one.
_OPENING_GAP_THRESHOLD = 6
_NEWTON_STEPS = 100
# Minimum number of cycles, and share of residual variance explained, to accept a periodic pattern.
_SCHEDULE_CYCLES, _SCHEDULE_SHARE = 4, 0.5


def _build_design_matrix(days: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * days / _DAYS_IN_YEAR
    fourier_terms = [
        func(harmonic * angle) for harmonic in (1, 2) for func in (np.sin, np.cos)
    ]
    return np.column_stack([np.ones(len(days)), *fourier_terms, np.eye(7)[days % 7]])


def _detect_opening_day(counts: np.ndarray) -> int:
    first_active_day = int(np.argmax(counts > 0))
    active_rate = (np.count_nonzero(counts) - 1) / (len(counts) - first_active_day)
    return (
        first_active_day
        if first_active_day * active_rate > _OPENING_GAP_THRESHOLD
        else 0
    )


def _clip_single_outlier(counts: np.ndarray) -> np.ndarray:
    """Cap counts at twice the second-largest value to limit a one-off spike, e.g. from duplicates.

    Recurring spikes are preserved, as is the count of a port with only one active day.
    """
    second_largest = np.sort(counts)[-2:][0]
    return np.minimum(counts, 2 * second_largest) if second_largest else counts


def _fit_poisson(
    design: np.ndarray, counts: np.ndarray, exposure: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return Poisson regression weights and a convergence flag; intercept-only if not converged."""
    penalty = np.diag(_PRIOR_STDDEVS**-2)
    weights = intercept_only = np.eye(design.shape[1])[0] * np.log(
        counts.sum() / exposure.sum()
    )
    for _ in range(_NEWTON_STEPS):
        expected = exposure * np.exp(design @ weights)
        gradient = design.T @ (counts - expected) - penalty @ weights
        step = np.linalg.solve((design.T * expected) @ design + penalty, gradient)
        step_size = np.abs(step).max()
        weights = weights + step / max(step_size, 1)
        if step_size < 1e-6:
            return weights, True
    return intercept_only, False


def _fit_quasi_poisson(
    design: np.ndarray, counts: np.ndarray, exposure: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Fit with an overdispersion correction, as group arrivals are weaker seasonal evidence."""
    expected = exposure * np.exp(design @ _fit_poisson(design, counts, exposure)[0])
    dispersion = max(((counts - expected) ** 2).sum() / expected.sum(), 1)
    return _fit_poisson(design, counts / dispersion, exposure / dispersion)


def _forecast_periodic_component(residuals: np.ndarray, horizon: int) -> np.ndarray:
    """Extrapolate a periodic pattern in the residuals, such as a ship's regular port calls.

    The period is selected by leave-one-out cross-validation: each day is predicted from the other
    days in the same phase.
    """
    days = np.arange(len(residuals) + horizon)
    best_forecast = np.zeros(horizon)
    min_error = (1 - _SCHEDULE_SHARE) * (residuals**2).sum()
    for period in range(2, len(residuals) // _SCHEDULE_CYCLES + 1):
        phases, future_phases = np.split(days % period, [len(residuals)])
        sums = np.bincount(phases, residuals)
        sizes = np.bincount(phases)
        error = (
            (residuals - (sums[phases] - residuals) / (sizes[phases] - 1)) ** 2
        ).sum()
        if error < min_error:
            best_forecast = (sums / sizes)[future_phases]
            min_error = error
    return best_forecast


def forecast_port(
    port: pa.Table, weekday_profile: list[float], history: int, horizon: int
) -> pa.Table:
    """Forecast the next `horizon` days from the `arrivals` of each `day` in [0, `history`)."""
    counts = np.zeros(history)
    counts[port["day"].to_numpy()] = port["arrivals"].to_numpy()
    days = np.arange(history + horizon)
    design = _build_design_matrix(days)
    exposure = np.array(weekday_profile)[days % 7]
    train = slice(_detect_opening_day(counts), history)
    future = slice(history, None)
    clipped = _clip_single_outlier(counts[train])
    weights, converged = _fit_quasi_poisson(design[train], clipped, exposure[train])
    # Fourier terms extrapolate poorly from a short history, so cap at twice the peak fitted level.
    log_levels = design @ weights
    fitted = exposure * np.exp(
        np.minimum(log_levels, log_levels[train].max() + np.log(2))
    )
    forecast = fitted[future] + _forecast_periodic_component(
        clipped - fitted[train], horizon
    )
    return pa.table(
        {
            "port_code": pa.repeat(port["port_code"][0], horizon),
            "day": days[future].astype("int32"),
            "forecast": np.maximum(forecast, 0),
            "converged": np.full(horizon, converged),
        }
    )
