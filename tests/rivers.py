"""Synthetic river time series for model training tests."""

import math
import random
from datetime import datetime

from tests.brute_force import HOUR
from tests.odd_tables import write_tables

START = datetime(2024, 4, 1)


def generate_river_series(length: int, seed: int = 0) -> list[tuple]:
    """Generate hourly ``(level, rain)`` pairs with a daily cycle and a decaying rain response."""
    rng = random.Random(seed)
    rain_response = 0.0
    values = []
    for n in range(length):
        rain = rng.choice([0] * 12 + [4, 12])
        values.append((3 + math.sin(n * math.tau / 24) + rain_response, rain))
        rain_response = 0.85 * rain_response + 0.02 * rain
    return values


def write_rivers(folder, **series_by_station: list[tuple]) -> str:
    rows = [
        (station, START + n * HOUR, level, rain, None)
        for station, values in series_by_station.items()
        for n, (level, rain) in enumerate(values)
    ]
    return write_tables(
        folder, gauge_readings=[(seq, *row) for seq, row in enumerate(rows)]
    )
