"""Demand model for a single daily time series of at most a few thousand days.

Implements the decomposable model of Taylor and Letham, "Forecasting at Scale" (2018): a piecewise-linear
trend with a Laplace prior on its slope changes, Fourier seasonality and linear regressors. The posterior
mode is found by penalised least squares. ``models.forecasting`` runs one fit per Spark group.
"""

from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

import numpy as np

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEK, WEEKLY_ORDER = 7, 3
YEAR, YEARLY_ORDER = 365.25, 10
DAYS_FOR_YEARLY = 730
TREND_PRIOR_SCALE = 5.0
REGRESSOR_PRIOR_SCALE = 10.0

_REWEIGHTING_ITERATIONS = 12
_LINEARISATION_ITERATIONS = 12
_CONVERGENCE_TOLERANCE = 1e-4
_MIN_SLOPE_CHANGE = 1e-6
_MIN_NOISE = 1e-8

OUTPUT_COLUMNS = (
    "yhat",
    "yhat_lower",
    "yhat_upper",
    "trend",
    "weekly",
    "yearly",
    "regressors",
)


@dataclass(frozen=True)
class ForecastSettings:
    """Model hyperparameters. Smaller prior scales regularise slope changes and seasonality more strongly.

    Yearly seasonality is fitted with at least two years of history, or when ``always_yearly`` is set.
    """

    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    seasonality_mode: Literal["additive", "multiplicative"] = "additive"
    always_yearly: bool = False
    band: float = 0.95
    regressors: tuple[str, ...] = ()


def _fourier_features(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = np.outer(days % period, np.arange(1, order + 1)) * (2 * np.pi / period)
    return np.hstack([np.sin(angles), np.cos(angles)])


def _trend_basis(time: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    """Build the intercept, slope and hinge features, with changepoints spaced evenly over the early history."""
    candidate_times = time[train_mask][
        : max(int(train_mask.sum() * CHANGEPOINT_RANGE), 1)
    ]
    changepoint_indices = (
        np.linspace(
            0, len(candidate_times) - 1, min(CHANGEPOINTS, len(candidate_times) - 1) + 1
        )
        .round()
        .astype(int)[1:]
    )
    return np.column_stack(
        [
            np.ones_like(time),
            time,
            np.maximum(time[:, None] - candidate_times[changepoint_indices], 0),
        ]
    )


def _standardise_regressors(
    regressors: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return z-scores based on the training rows. Regressors that are constant in training are set to 0."""
    history = regressors[train_mask]
    has_variance = np.ptp(history, axis=0) > 0
    return (
        (regressors - history.mean(axis=0))
        * has_variance
        / np.where(has_variance, history.std(axis=0), 1)
    )


def _penalised_fit(
    design: np.ndarray,
    y: np.ndarray,
    prior_scales: np.ndarray,
    changepoints: slice,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit least squares with Laplace priors on ``changepoints``, normal priors elsewhere and unknown noise variance."""
    gram = design.T @ design
    xty = design.T @ y
    yty = y @ y
    penalty = prior_scales**-2.0
    weights = initial_weights
    for _ in range(_REWEIGHTING_ITERATIONS):
        noise_variance = max(
            (yty - weights @ (2 * xty - gram @ weights)) / len(y), _MIN_NOISE
        )
        if weights[changepoints].any():
            penalty[changepoints] = 1 / (
                prior_scales[changepoints]
                * np.maximum(np.abs(weights[changepoints]), _MIN_SLOPE_CHANGE)
            )
        previous_weights = weights
        weights = np.linalg.solve(gram + np.diag(noise_variance * penalty), xty)
        if np.abs(weights - previous_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _fit(
    trend: np.ndarray,
    effects: np.ndarray,
    y: np.ndarray,
    prior_scales: np.ndarray,
    multiplicative: bool,
) -> np.ndarray:
    """Fit the model and return the trend weights followed by the effect weights."""
    trend_width = trend.shape[1]
    changepoints = slice(2, trend.shape[1])
    weights = np.zeros(len(prior_scales))
    weights[0] = y.mean()
    if np.ptp(y) == 0:
        return weights
    if not multiplicative:
        return _penalised_fit(
            np.hstack([trend, effects]), y, prior_scales, changepoints, weights
        )

    def compute_loss(candidate: np.ndarray) -> float:
        residuals = y - trend @ candidate[:trend_width] * (
            1 + effects @ candidate[trend_width:]
        )
        penalties = (candidate / prior_scales) ** 2 / 2
        penalties[changepoints] = np.abs(candidate / prior_scales)[changepoints]
        return np.log(
            max(np.mean(residuals**2), _MIN_NOISE)
        ) / 2 + penalties.sum() / len(y)

    def refit_effects(candidate: np.ndarray) -> np.ndarray:
        level = trend @ candidate[:trend_width]
        effect_weights = _penalised_fit(
            effects * level[:, None],
            y - level,
            prior_scales[trend_width:],
            slice(0),
            candidate[trend_width:],
        )
        return np.concatenate([candidate[:trend_width], effect_weights])

    # Variable projection: update the trend by Gauss-Newton, then solve exactly for the effects, which are linear given the trend.
    weights = refit_effects(weights)
    for _ in range(_LINEARISATION_ITERATIONS):
        level, lift, previous_loss = (
            trend @ weights[:trend_width],
            effects @ weights[trend_width:],
            compute_loss(weights),
        )
        jacobian = np.hstack([trend * (1 + lift)[:, None], effects * level[:, None]])
        step = (
            _penalised_fit(
                jacobian, y + level * lift, prior_scales, changepoints, weights
            )
            - weights
        )
        trials = (refit_effects(weights + step / 2**halvings) for halvings in range(6))
        weights = next(
            (trial for trial in trials if compute_loss(trial) < previous_loss), weights
        )
        if previous_loss - compute_loss(weights) < _CONVERGENCE_TOLERANCE:
            break
    return weights


def fit_predict(
    days: np.ndarray, y: np.ndarray, regressors: np.ndarray, settings: ForecastSettings
) -> dict[str, np.ndarray]:
    """Fit on the days where ``y`` is not NaN and return ``OUTPUT_COLUMNS`` for all days.

    ``days`` must be in ascending order. Effects are fractions of the trend in a multiplicative model,
    and in units of ``y`` otherwise.
    """
    train_mask = ~np.isnan(y)
    first_day, last_day = days[train_mask][[0, -1]]
    time = (days - first_day) / max(last_day - first_day, 1)
    y_scale = np.abs(y[train_mask]).max() or 1.0
    multiplicative = settings.seasonality_mode == "multiplicative"

    has_yearly = settings.always_yearly or last_day - first_day >= DAYS_FOR_YEARLY
    bases = {
        "trend": _trend_basis(time, train_mask),
        "weekly": _fourier_features(days, WEEK, WEEKLY_ORDER),
        "yearly": _fourier_features(days, YEAR, YEARLY_ORDER if has_yearly else 0),
        "regressors": _standardise_regressors(regressors, train_mask),
    }
    trend_basis, *effect_bases = bases.values()
    widths = [basis.shape[1] for basis in bases.values()]
    seasonal_scale = settings.seasonality_prior_scale
    component_scales = [
        settings.changepoint_prior_scale,
        seasonal_scale,
        seasonal_scale,
        REGRESSOR_PRIOR_SCALE,
    ]
    prior_scales = np.repeat(component_scales, widths)
    prior_scales[:2] = TREND_PRIOR_SCALE
    weights = _fit(
        trend_basis[train_mask],
        np.hstack(effect_bases)[train_mask],
        y[train_mask] / y_scale,
        prior_scales,
        multiplicative,
    )

    components = {
        name: basis
        @ component_weights
        * (1.0 if multiplicative and name != "trend" else y_scale)
        for (name, basis), component_weights in zip(
            bases.items(), np.split(weights, np.cumsum(widths))
        )
    }
    total_effect = (
        components["weekly"] + components["yearly"] + components["regressors"]
    )
    fitted = (
        components["trend"] * (1 + total_effect)
        if multiplicative
        else components["trend"] + total_effect
    )
    half_width = _interval_half_width(
        (y - fitted)[train_mask], weights[2 : widths[0]] * y_scale, time, settings.band
    )
    predictions = {
        "yhat": fitted,
        "yhat_lower": fitted - half_width,
        "yhat_upper": fitted + half_width,
    }
    return {
        **{name: np.maximum(values, 0.0) for name, values in predictions.items()},
        **components,
    }


def _interval_half_width(
    residuals: np.ndarray, slope_changes: np.ndarray, time: np.ndarray, coverage: float
) -> np.ndarray:
    """Return the prediction interval's half-width, combining observation noise and trend uncertainty.

    Future slope changes are assumed to resemble past ones. With heavy-tailed residuals, the interval
    widens until it reaches the requested ``coverage`` on the training data.
    """
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    noise_half_width = max(
        z * np.sqrt(np.mean(residuals**2)), np.quantile(np.abs(residuals), coverage)
    )
    mean_abs_change = np.abs(slope_changes).mean() if len(slope_changes) else 0.0
    drift_variance = (
        len(slope_changes) * 2 * mean_abs_change**2 * np.maximum(time - 1, 0) ** 3 / 3
    )
    return np.sqrt(noise_half_width**2 + z**2 * drift_variance)
