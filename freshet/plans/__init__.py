"""Predefined queries over a directory of raw tables, each a function of ``(spark, data_dir)``.

Queries that run a job or a stream write to a new scratch directory and return the written data.
Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL for independent validation.
"""

from datetime import datetime

# Default reference timestamp that queries use as the current time.
DEFAULT_AS_OF = datetime(2024, 6, 12, 12)
