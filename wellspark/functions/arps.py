"""Vectorized least-squares fitting of Arps decline curves to batches of wells. Runs on executors.

With curvature ``c = b * di``, the curve is ``ln q = ln qi - di * ln(1 + c * t) / c``. For a fixed
``c`` this is a linear regression with a closed-form solution, so only ``c`` needs to be searched.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

MAX_DECLINE = 1.0
MAX_EXPONENT = 2.0

# The curvature search grid is roughly linear below this value and logarithmic above it. The best
# grid point is then refined by repeatedly halving the step size.
SERIES_EXPANSION_THRESHOLD = 1e-3
GRID_STEPS = 32
REFINEMENT_STEPS = 10

FIT_SCHEMA = """
    well_id string, points bigint, qi double, di double, b double, rmse_log double, last_index int,
    last_month string
"""


def fit_curves(
    counts: np.ndarray, months: np.ndarray, log_rates: np.ndarray
) -> list[np.ndarray]:
    """Fit an Arps curve per well and return arrays of ``qi``, ``di``, ``b`` and log-space RMSE.

    ``months`` and ``log_rates`` are concatenated across wells; ``counts`` gives the number of
    points for each well.
    """
    offsets = np.cumsum(counts) - counts
    log_range = np.log1p(MAX_DECLINE * MAX_EXPONENT / SERIES_EXPANSION_THRESHOLD)

    def well_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets) / counts

    def demean(values: np.ndarray) -> np.ndarray:
        return values - np.repeat(well_mean(values), counts)

    centered_rates = demean(log_rates)

    def fit_at(position: np.ndarray) -> tuple[np.ndarray, ...]:
        curvature = SERIES_EXPANSION_THRESHOLD * np.expm1(position * log_range)
        curvatures = np.repeat(curvature, counts)
        transformed_time = np.divide(
            np.log1p(curvatures * months),
            curvatures,
            out=months.copy(),
            where=curvatures > 0,
        )
        centered_time = demean(transformed_time)
        decline = np.clip(
            -well_mean(centered_time * centered_rates) / well_mean(centered_time**2),
            curvature / MAX_EXPONENT,
            MAX_DECLINE,
        )
        return (
            well_mean(
                (centered_rates + np.repeat(decline, counts) * centered_time) ** 2
            ),
            decline,
            curvature,
            transformed_time,
        )

    def select_best_position(positions: np.ndarray) -> np.ndarray:
        errors = np.array([fit_at(position)[0] for position in positions])
        return positions[errors.argmin(axis=0), np.arange(len(counts))]

    best = select_best_position(np.linspace(0, np.ones(len(counts)), GRID_STEPS + 1))
    for step in 0.5 ** np.arange(1, REFINEMENT_STEPS + 1) / GRID_STEPS:
        best = select_best_position(np.clip([best, best - step, best + step], 0, 1))

    mse, decline, curvature, transformed_time = fit_at(best)
    exponent = np.divide(
        curvature, decline, out=np.zeros_like(curvature), where=decline > 0
    )
    initial_rate = np.exp(well_mean(log_rates) + decline * well_mean(transformed_time))
    return [
        initial_rate,
        decline + 0.0,
        np.minimum(exponent, MAX_EXPONENT),
        np.sqrt(mse),
    ]


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit each row's ``months`` and ``log_rates`` and yield Arrow batches in ``FIT_SCHEMA``.

    ``well_id``, ``last_index`` and ``last_month`` are passed through unchanged.
    """
    field_names = [field.split()[0] for field in FIT_SCHEMA.split(",")]
    for batch in filter(len, batches):
        counts = batch["months"].value_lengths().to_numpy().astype(np.int64)
        months = batch["months"].flatten().to_numpy().astype(float)
        fits = fit_curves(counts, months, batch["log_rates"].flatten().to_numpy())
        passthrough_cols = batch["last_index"], batch["last_month"]
        yield pa.record_batch(
            [batch["well_id"], counts, *fits, *passthrough_cols], names=field_names
        )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
