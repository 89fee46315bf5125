"""fanread: parallel, key-partitioned reads of relational databases into Spark.

Given a table, subquery or common table expression and one or more key
columns, fanread discovers the distinct key tuples, groups them into batches
and fetches each batch with its own statement in its own Spark task,
returning an ordinary DataFrame.
"""

from .operators.fetch import fetch_each
from .operators.mapping import map_rows, map_columns, map_by_position
from .operators.read import (
    aggregate_partitions,
    batch_keys,
    count_keys,
    count_rows,
    discover_keys,
    partition_plan,
    plan_batches,
    read_keys,
    read_partitioned,
    read_query,
    redistribute_rows,
)
from .operators.hot_keys import read_splitting_hot_keys
from .operators.key_set import keep_key_tuples
from .operators.shards import read_shards
from .plans.spec import ReadSpec
from .sources.connections import (
    ConnectionChoice,
    ConnectionFactory,
    DuckDBFile,
    JdbcSettings,
    SQLiteFile,
    duckdb_file,
    sqlite_file,
)

__all__ = [
    "ConnectionChoice",
    "ConnectionFactory",
    "DuckDBFile",
    "JdbcSettings",
    "ReadSpec",
    "SQLiteFile",
    "aggregate_partitions",
    "batch_keys",
    "count_keys",
    "count_rows",
    "discover_keys",
    "duckdb_file",
    "fetch_each",
    "keep_key_tuples",
    "map_by_position",
    "map_columns",
    "map_rows",
    "partition_plan",
    "plan_batches",
    "read_keys",
    "read_partitioned",
    "read_query",
    "read_shards",
    "read_splitting_hot_keys",
    "redistribute_rows",
    "sqlite_file",
]
