"""Input features, output bounds and sampling configuration for the forecasting model.

Lags and window sizes are measured in readings. Feature names use hours because gauges normally
report hourly; gaps are not filled.
"""

from dataclasses import dataclass

LEVEL_LAGS = (1, 2, 3, 6, 12, 24)
LEVEL_CHANGES = (1, 6, 24)
LEVEL_MEANS = (12, 24)
RAIN_LAGS = (1, 3, 6, 12, 24)
RAIN_SUMS = (6, 12, 24, 48)

# Flags are set strictly above these thresholds. Rain is in mm per hour, level in metres.
HEAVY_RAIN = 10.0
EXTREME_RAIN = 25.0
HIGH_WATER = 3.0
MONSOON_MONTHS = (6, 7, 8, 9)

LEVEL_FEATURES = (
    *(f"level_lag_{k}h" for k in LEVEL_LAGS),
    *(f"level_change_{k}h" for k in LEVEL_CHANGES),
    *(f"level_mean_{k}h" for k in LEVEL_MEANS),
)
RAIN_FEATURES = (
    *(f"rain_lag_{k}h" for k in RAIN_LAGS),
    *(f"rain_sum_{k}h" for k in RAIN_SUMS),
)
FLAG_FEATURES = (
    "is_heavy_rain",
    "is_extreme_rain",
    "hour",
    "month",
    "is_monsoon",
    "rain_when_high",
    "heavy_rain_monsoon",
    "is_above_normal",
    "is_above_watch",
)

# Model input order. Saved scalers and weights depend on this order.
FEATURES = LEVEL_FEATURES + RAIN_FEATURES + FLAG_FEATURES

# Number of preceding readings needed to compute one feature row.
FEATURE_LOOKBACK = max(RAIN_SUMS) - 1

# Forecast horizon in hours, and bounds on the predicted level in metres.
HORIZON = 6
MIN_LEVEL = 0.1
MAX_LEVEL = 12.0


@dataclass(frozen=True)
class Sampling:
    """Input sequence length and chronological train/validation/test split.

    A sample's input is the `sequence_length` feature rows before its target. Samples remaining
    after the train and validation splits form the test set.
    """

    sequence_length: int = 72
    train_share: float = 0.7
    validation_share: float = 0.15

    def __post_init__(self) -> None:
        if self.sequence_length < 1:
            raise ValueError("sequence_length must be at least 1")
        if not 0 < self.train_share < self.train_share + self.validation_share < 1:
            raise ValueError(
                "train, validation and test samples must each have a share"
            )

    @property
    def context_readings(self) -> int:
        """Number of readings needed to build one input sequence."""
        return self.sequence_length + FEATURE_LOOKBACK


DEFAULT_SAMPLING = Sampling()
