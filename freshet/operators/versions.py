"""Merge-on-read upserts for append-only tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], is_update: Column
) -> DataFrame:
    """Drop rows superseded by an update with the same `keys` and a higher ``batch_id``.

    Only rows matching `is_update` can supersede others. The first batch holds most of the rows,
    and the anti-join avoids shuffling it as long as the updates are small enough to broadcast.
    """
    key_condition = " AND ".join(f"own.{name} = later.{name}" for name in keys)
    is_superseded = expr(f"{key_condition} AND own.batch_id < later.batch_id")
    return df.alias("own").join(
        df.filter(is_update).alias("later"), is_superseded, "left_anti"
    )
