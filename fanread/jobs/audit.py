"""Checks of copied tables: references that point to no row."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """A column whose values name rows of another table."""

    table: str
    column: str
    target: str
    target_column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


def audit_references(tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """One row for each reference, also when nothing is wrong.

    n_rows counts the rows of the referring table, n_null those without a
    value, n_orphans those whose value is in no row of the table referred to
    and n_orphan_values the distinct values among them. Text compares exactly.
    Rows are counted by value before anything is joined, so a frequent value is
    one row, and each table referred to is joined once for all its references.
    """
    audited = []
    for target in sorted({(r.target, r.target_column) for r in references}):
        own = [r for r in references if (r.target, r.target_column) == target]
        keys = tables[target[0]].select(F.col(target[1]).alias("key")).where("key IS NOT NULL").distinct()
        values = [
            tables[r.table].groupBy(F.col(r.column).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(r.name).alias("reference"), "value", "n")
            for r in own
        ]
        joined = reduce(DataFrame.unionAll, values).join(keys, F.col("value") == F.col("key"), "left")
        orphan = F.col("value").isNotNull() & F.col("key").isNull()
        counted = joined.groupBy("reference").agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
            F.sum(F.when(orphan, F.col("n"))).alias("n_orphans"),
            F.count(F.when(orphan, F.lit(1))).alias("n_orphan_values"),
        )
        names = counted.sparkSession.createDataFrame([(r.name,) for r in own], "reference string")
        audited.append(names.join(counted, "reference", "left").na.fill(0))
    return reduce(DataFrame.unionAll, audited)
