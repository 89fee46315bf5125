"""Row mappers: turn every fetched row into exactly one row of a new shape.

Prefer :func:`map_columns`, whose expressions run in the JVM inside
whole-stage code generation. :func:`map_rows` runs arbitrary Python on
Arrow-backed pandas batches for what expressions cannot say, and checks that
each batch keeps its row count.
"""

from __future__ import annotations

from typing import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """One output column per entry, computed from each row by a column expression."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])


def map_by_position(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Map fetched columns by position onto declared names and types."""
    if isinstance(schema, str):
        schema = df.sparkSession.createDataFrame([], schema).schema
    cols = df.columns
    if len(cols) < len(schema.fields):
        raise ValueError(f"declared {len(schema.fields)} columns, the rows have {len(cols)}")
    mapped = [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(cols, schema.fields)]
    rest = [F.col(c) for c in cols[len(schema.fields):]]
    return df.select(*mapped, *rest)


def map_rows(
    df: DataFrame, mapper: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Apply a vectorized Python mapper batch by batch; one output row per input row."""

    def run(frames):
        for frame in frames:
            out = mapper(frame)
            if len(out) != len(frame):
                raise ValueError(
                    f"row mapper returned {len(out)} rows for {len(frame)}; it must map one to one"
                )
            yield out

    return df.mapInPandas(run, schema)
