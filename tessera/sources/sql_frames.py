"""Run parameterised SQL over named DataFrames.

Frames are registered as temporary views under the given names and the
statement runs with bound parameters (``:name`` markers), so values are
never formatted into the SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_over_frames(spark: SparkSession, statement: str, frames: Mapping[str, DataFrame],
                    args: Mapping[str, Any] | None = None) -> DataFrame:
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(args or {}))
