"""The statements of a partitioned read as text, to review them or to run them elsewhere."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.batching import assign_batches
from ..plans.spec import ReadSpec
from ..plans.sql import fetch_sql
from ..sources.dialects import dialect_for_url


def write_statements(keys: DataFrame, table: str, columns: Sequence[str], servers: Sequence[str], set_size: int = 1) -> DataFrame:
    """One fetch statement for each batch of ``set_size`` keys and each kind of server.

    ``keys`` has the key tuples in columns named as in ``table``; repeated ones
    count once. ``servers`` are kinds of JDBC URLs, such as ``oracle``. Names are
    quoted and values written as literals as each server reads them. Returns
    server, batch_id, n_keys and statement. Doubles that are NaN or infinite have
    no literal and raise an error.
    """
    names = keys.columns
    batches = assign_batches(keys.distinct(), names, set_size).frame
    grouped = batches.groupBy("batch_id").agg(F.collect_list(F.struct(*names)).alias("keys"))

    def write(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            rows = []
            for batch_id, tuples in zip(*(batch.column(c).to_pylist() for c in ("batch_id", "keys"))):
                for server in servers:
                    dialect = dialect_for_url(f"jdbc:{server}:")
                    quote = dialect.quote
                    spec = ReadSpec.of(quote(table), [quote(n) for n in names], select=", ".join(map(quote, columns)), key_names=names)
                    predicate = dialect.literal_predicate(spec.keys, [tuple(t[n] for n in names) for t in tuples])
                    rows.append((server, batch_id, len(tuples), fetch_sql(spec, predicate, quote)))
            yield pa.RecordBatch.from_pylist([dict(zip(OUT.names, r)) for r in rows], schema=OUT)

    return grouped.mapInArrow(write, "server string, batch_id long, n_keys long, statement string")


OUT = pa.schema([("server", pa.string()), ("batch_id", pa.int64()), ("n_keys", pa.int64()), ("statement", pa.string())])
