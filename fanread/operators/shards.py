"""One table that is spread over several databases."""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType, StructField, StructType

from ..sources import dbapi_reader
from ..sources.connections import ConnectionFactory
from .read import _spec, read_partitioned


def read_shards(
    spark: SparkSession,
    shards: Mapping[int, ConnectionFactory],
    source: str,
    keys: str | Sequence[str],
    *,
    shard_column: str = "shard",
    select: str | None = None,
    where: str | None = None,
    prefix_sql: str | None = None,
    **options,
) -> DataFrame:
    """Reads ``source`` from every database of ``shards``, each partitioned on its own keys, as one DataFrame.

    The drivers may differ in how they mark bound values and in whether they
    report types. A column's type comes from the first database that knows it;
    a database without rows may not, and then adds none. ``shard_column`` holds
    the database's number. ``options`` are those of ``read_partitioned``.
    """
    if not shards:
        raise ValueError("a sharded read needs at least one connection")
    spec = _spec(source, keys, 1, select, where, prefix_sql, None)
    found = [dbapi_reader.output_schema(factory, spec, untyped=True) for factory in shards.values()]
    if len({len(s.fields) for s in found}) > 1:
        raise ValueError("the databases return different numbers of columns")
    fields = []
    for same in zip(*(s.fields for s in found)):
        known = [f for f in same if not isinstance(f.dataType, NullType)]
        fields.append(known[0] if known else StructField(same[0].name, StringType()))
    parts = [
        read_partitioned(
            spark, factory, source, keys, select=select, where=where, prefix_sql=prefix_sql, schema=StructType(fields), **options
        ).withColumn(shard_column, F.lit(int(number)))
        for number, factory in shards.items()
    ]
    return reduce(DataFrame.unionAll, parts)
