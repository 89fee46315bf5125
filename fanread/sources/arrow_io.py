"""Run one statement on a DB-API connection and hand the rows over as Arrow.

DuckDB connections return Arrow record batches directly. Other DB-API
connections are read with ``fetchmany`` and converted column by column into
the declared Arrow schema.
"""

from __future__ import annotations

from typing import Any, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

#: Rows per Arrow batch read from the database; Spark's own default batch
#: size, small enough for wide rows with long text.
FETCH_ROWS = 10_000


def _is_duckdb(conn: Any) -> bool:
    return type(conn).__module__.split(".")[0].lstrip("_") == "duckdb"


def spark_to_arrow(schema: StructType) -> pa.Schema:
    return to_arrow_schema(schema, timestamp_utc=True)


def arrow_to_spark(schema: pa.Schema) -> StructType:
    """Arrow to Spark types; a timestamp without a zone stays without one."""
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def _conform(batch: pa.RecordBatch, target: pa.Schema | None) -> pa.RecordBatch:
    if target is None:
        return batch
    if batch.schema.equals(target):
        return batch
    _same_width(batch.num_columns, target)
    arrays = []
    for i, f in enumerate(target):
        col = batch.column(i)
        arrays.append(col if col.type.equals(f.type) else col.cast(f.type, safe=True))
    return pa.RecordBatch.from_arrays(arrays, schema=target)


def _same_width(columns: int, target: pa.Schema) -> None:
    if columns != len(target):
        raise ValueError(f"the declared schema has {len(target)} columns, the result has {columns}")


def execute_arrow(
    conn: Any, sql: str, params: Sequence[Any] | Mapping[str, Any], target: pa.Schema | None
) -> Iterator[pa.RecordBatch]:
    """Yield the statement's rows as record batches, cast by position to ``target``."""
    if _is_duckdb(conn):
        reader = conn.sql(sql, params=params or None).to_arrow_reader(FETCH_ROWS)
        for batch in reader:
            if batch.num_rows:
                yield _conform(batch, target)
        return
    if target is None:
        raise ValueError("this connection cannot report types; declare the output schema")
    cur = conn.cursor()
    try:
        # Without values, some drivers take per cent signs as they are only if no list is given.
        cur.execute(sql, params) if params else cur.execute(sql)
        while True:
            rows = cur.fetchmany(FETCH_ROWS)
            if not rows:
                break
            columns = list(zip(*rows))
            _same_width(len(columns), target)
            arrays = [_column(list(c), f.type) for c, f in zip(columns, target)]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)
    finally:
        cur.close()


def _column(values: list, arrow_type: pa.DataType) -> pa.Array:
    """Values as returned by the driver, in the declared type (cast when the driver's type differs)."""
    try:
        return pa.array(values, type=arrow_type)
    except (pa.ArrowInvalid, pa.ArrowTypeError, TypeError):
        if pa.types.is_decimal(arrow_type):
            import decimal

            values = [None if v is None else decimal.Decimal(str(v)) for v in values]
            return pa.array(values, type=arrow_type)
        return pa.array(values).cast(arrow_type)


def probe_arrow_schema(conn: Any, sql: str) -> pa.Schema | None:
    """Arrow schema of a zero-row statement, or ``None`` if the driver cannot say."""
    if _is_duckdb(conn):
        return conn.sql(sql).to_arrow_table().schema
    return None


def sample_arrow_schema(conn: Any, sql: str) -> pa.Schema:
    """Arrow schema of a statement's first rows, for drivers that report no types; the null type for columns without a value."""
    cur = conn.cursor()
    try:
        cur.execute(sql)
        names = [d[0] for d in cur.description]
        columns = list(zip(*cur.fetchmany(FETCH_ROWS))) or [()] * len(names)
    finally:
        cur.close()
    return pa.schema([(name, _sampled_type(values)) for name, values in zip(names, columns)])


def _sampled_type(values: Sequence[Any]) -> pa.DataType:
    found = pa.array(values).type
    if pa.types.is_decimal(found):
        # Later rows may have more digits before the point than these.
        return pa.decimal128(38, found.scale)
    if pa.types.is_timestamp(found):
        return pa.timestamp("us", found.tz)
    return found


def combine_small(batches: Iterator[pa.RecordBatch], target_rows: int = FETCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Merge consecutive small batches (many short statements) into fuller ones."""
    pending: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if batch.num_rows >= target_rows and not pending:
            yield batch
            continue
        pending.append(batch)
        rows += batch.num_rows
        if rows >= target_rows:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending, rows = [], 0
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def with_column(batch: pa.RecordBatch, name: str, value: int, target: pa.Schema) -> pa.RecordBatch:
    arrays = list(batch.columns) + [pa.repeat(pa.scalar(value, pa.int64()), batch.num_rows)]
    return pa.RecordBatch.from_arrays(arrays, schema=target)
