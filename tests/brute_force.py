"""Row-by-row reference implementation of the forecaster, independent of the library's logic."""

from bisect import bisect
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean
from typing import NamedTuple

import numpy as np

from freshet.plans.gauges_sql import CLEAN_READINGS
from freshet.plans.models_sql import CURRENT_MODELS
from tests.compare import run_sql

HOUR = timedelta(hours=1)


class Reading(NamedTuple):
    ts: datetime
    level: float
    rain: float


def load_histories(
    data_dir: str, sql: str = CLEAN_READINGS
) -> dict[str, list[Reading]]:
    """Load each gauge's readings, ordered by timestamp."""
    histories = defaultdict(list)
    for row in run_sql(f"FROM ({sql}) ORDER BY ts", data_dir).to_pylist():
        histories[row["station_id"]].append(
            Reading(row["ts"], row["level"], row["rain"] or 0.0)
        )
    return histories


def load_saved_models(data_dir: str) -> dict[str, dict]:
    """Return each gauge's loadable model and its weights, keyed by station ID."""
    models = run_sql(
        f"FROM ({CURRENT_MODELS}) JOIN networks USING (network_id)", data_dir
    )
    return by_station(models.to_pylist())


def by_station(models: list[dict]) -> dict[str, dict]:
    return {
        row["station_id"]: row | {"weights": np.array(row["weights"])} for row in models
    }


def build_features(series: list[Reading]) -> list[list[float]]:
    levels = [r.level for r in series]
    rainfall = [r.rain for r in series]
    mean_level, features = fmean(levels), []
    for i, (ts, level, rain) in enumerate(series):
        is_monsoon = 6 <= ts.month <= 9
        features.append(
            [levels[i - k] if i >= k else mean_level for k in (1, 2, 3, 6, 12, 24)]
            + [level - levels[i - k] if i >= k else 0 for k in (1, 6, 24)]
            + [fmean(levels[max(i + 1 - k, 0) : i + 1]) for k in (12, 24)]
            + [rainfall[i - k] if i >= k else 0 for k in (1, 3, 6, 12, 24)]
            + [sum(rainfall[max(i + 1 - k, 0) : i + 1]) for k in (6, 12, 24, 48)]
            + [rain > 10, rain > 25, ts.hour, ts.month, is_monsoon]
            + [rain if level > 3 else 0, rain > 10 and is_monsoon, level > 5, level > 6]
        )
    return features


def run_network(weights: np.ndarray, sequence: np.ndarray) -> float:
    offset = 0

    def unpack(*shape: int) -> np.ndarray:
        nonlocal offset
        start, offset = offset, offset + np.prod(shape)
        return weights[start:offset].reshape(shape)

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-z))

    for input_dim, units in ((29, 64), (64, 32)):
        kernel, recurrent, bias = (
            unpack(input_dim, 4 * units),
            unpack(units, 4 * units),
            unpack(4 * units),
        )
        output, cell, outputs = np.zeros(units), np.zeros(units), []
        for step in sequence:
            i, f, g, o = (step @ kernel + output @ recurrent + bias).reshape(4, units)
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            output = sigmoid(o) * np.tanh(cell)
            outputs.append(output)
        sequence = outputs
    hidden = np.maximum(output @ unpack(32, 32) + unpack(32), 0)
    hidden = np.maximum(hidden @ unpack(32, 16) + unpack(16), 0)
    return (hidden @ unpack(16, 1) + unpack(1)).item()


def predict(model: dict, features: list[list[float]]) -> float:
    scaled = (np.array(features, float) - model["x_mean"]) / model["x_scale"]
    return run_network(model["weights"], scaled) * model["y_scale"] + model["y_mean"]


def forecast(
    model: dict, series: list[Reading], horizon: int = 6, sequence_length: int = 72
) -> list[Reading]:
    predictions = []
    for _ in range(horizon):
        level = min(
            max(predict(model, build_features(series)[-sequence_length:]), 0.1), 12.0
        )
        predictions.append(Reading(series[-1].ts + HOUR, level, 0.0))
        series = series[-sequence_length:] + predictions[-1:]
    return predictions


def get_holdout_indices(series: list[Reading]) -> range:
    n_samples = max(len(series) - 72, 0)
    return range(72 + int(n_samples * 0.7) + int(n_samples * 0.15), len(series))


def classify_forecast_alert(level: float) -> str:
    return ["normal", "watch", "warning", "critical"][bisect([5, 6, 9], level)]


def rms(values) -> float:
    return fmean(value * value for value in values) ** 0.5
