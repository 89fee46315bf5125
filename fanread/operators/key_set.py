"""Key-set filter for rows already in Spark."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


def keep_key_tuples(df: DataFrame, keys: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``names`` equal any tuple of ``keys`` (matched by position).

    NULL matches NULL and text compares exactly. Each kept row appears once
    per copy in ``df``, however often its tuple is listed. This is a
    ``left_semi`` join: the key side is de-duplicated first, and Spark's
    adaptive execution broadcasts it only when its measured size is under
    the broadcast threshold, shuffling both sides otherwise.
    """
    names = list(names)
    tuples = keys.toDF(*[f"fr_k{i}" for i in range(len(names))]).distinct()
    cond = [df[n].eqNullSafe(tuples[f"fr_k{i}"]) for i, n in enumerate(names)]
    return df.join(tuples, cond, "left_semi")
