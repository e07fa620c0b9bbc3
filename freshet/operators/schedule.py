"""Replay the retraining policy over a station's history.

Each training run depends on the previous one, so the series is split into fixed-size blocks. Each
block passes its last training state to the next, which determines the earliest it can retrain.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array

from freshet.functions.times import (
    HOUR_MICROS,
    epoch_micros,
    from_epoch_micros,
    hours_between,
)
from freshet.model.spec import DEFAULT_SAMPLING, Sampling
from freshet.operators.registry import DEFAULT_POLICY, RetrainPolicy
from freshet.operators.relay import Handover, Relay

# At this size, a block's timestamp array takes 8 MB.
BLOCK_READINGS = 2**20

_TRAINING_SCHEMA = """
    station_id string, training_no bigint, micros bigint, data_count bigint, last_micros bigint,
    last_count bigint"""


def compute_retrain_schedule(
    numbered_readings: DataFrame,
    policy: RetrainPolicy = DEFAULT_POLICY,
    sampling: Sampling = DEFAULT_SAMPLING,
    block_readings: int = BLOCK_READINGS,
) -> DataFrame:
    """Return the training runs that `policy` would have triggered, starting without a model."""
    min_readings = policy.readings_to_train(sampling)

    def replay_block(block: dict, state: dict | None) -> Iterator[dict | Handover]:
        timestamps = block["times"]
        offset = min_readings - 1 + block["stage"] * block_readings
        state = state or {"training_no": 0, "micros": None, "data_count": None}
        while (
            index := _find_next_training_index(timestamps, offset, state, policy)
        ) < len(timestamps):
            previous = {
                "last_micros": state["micros"],
                "last_count": state["data_count"],
            }
            training_no = state["training_no"] + 1
            micros = int(timestamps[index])
            state = {
                "training_no": training_no,
                "micros": micros,
                "data_count": offset + index + 1,
            }
            yield {"station_id": block["station_id"], **state, **previous}
        if offset + len(timestamps) < block["readings"]:
            yield Handover(block["stage"] + 1, state)

    blocks = build_time_blocks(numbered_readings, min_readings, block_readings)
    trained_at = from_epoch_micros(col("micros"))
    training_runs = Relay(replay_block, _TRAINING_SCHEMA).results(blocks)
    return training_runs.select(
        "station_id",
        "training_no",
        trained_at.alias("trained_at"),
        "data_count",
        (col("data_count") - col("last_count")).alias("new_readings"),
        hours_between(from_epoch_micros(col("last_micros")), trained_at).alias(
            "hours_since"
        ),
    )


def build_time_blocks(
    numbered_readings: DataFrame, first_reading_no: int, block_readings: int
) -> DataFrame:
    """Group each station's timestamps from `first_reading_no` on into fixed-size blocks.

    Each row holds the block index (``stage``) and the block's sorted timestamps (``times``).
    """
    stage = expr(f"(reading_no - {first_reading_no}) DIV {block_readings} AS stage")
    timestamps = sort_array(collect_list(epoch_micros(col("ts")))).alias("times")
    eligible_readings = numbered_readings.filter(col("reading_no") >= first_reading_no)
    return eligible_readings.groupBy("station_id", "readings", stage).agg(timestamps)


def _find_next_training_index(
    timestamps: np.ndarray, offset: int, state: dict, policy: RetrainPolicy
) -> int:
    """Return the block-relative index of the next training run, possibly past the block's end."""
    if not state["training_no"]:
        return 0
    min_age_index = np.searchsorted(
        timestamps, state["micros"] + policy.min_age_hours * HOUR_MICROS
    )
    return max(
        int(min_age_index), state["data_count"] + policy.min_new_readings - offset - 1
    )
