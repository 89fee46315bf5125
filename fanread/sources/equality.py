"""Which text keys a database treats as equal.

Many servers ignore case, accents or trailing blanks when they compare text. A
single ``SELECT DISTINCT`` then shows one spelling of each key, but several
statements over parts of the table, or a caller's own list, can name the same
key in different spellings, and each of them would read all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..plans.batching import Batches, materialize
from ..plans.spec import ReadSpec
from .connections import ConnectionFactory
from .dbapi_reader import fetch_batches

#: Texts that no common database treats as equal differ under this collation too.
LOOSEST = "UNICODE_CI_AI_RTRIM"
#: Alike keys that one statement asks about.
ASKED = 500


def merge_equal_keys(found: DataFrame, factory: ConnectionFactory, spec: ReadSpec, count_column: str | None = None) -> DataFrame:
    """``found`` with one spelling for all keys that the database treats as equal.

    Keys that have no other spelling stay as they are. For the others the
    database is asked once more for the distinct keys, all spellings of a key
    in the same statement, so that its own comparison decides.
    """
    names = list(spec.names)
    text = {f.name for f in found.schema.fields if isinstance(f.dataType, StringType)} & set(names)
    if not text:
        return found
    held = materialize(found)
    alike = Window.partitionBy(*[F.collate(F.col(n), LOOSEST) if n in text else F.col(n) for n in names])
    marked = held.withColumns({"fr_alike": F.count(F.lit(1)).over(alike), "fr_first": F.xxhash64(F.min(F.struct(*names)).over(alike))})
    others = marked.where("fr_alike > 1")
    n = others.count()
    if n == 0:
        return held
    # Each statement looks at all rows of its keys, so even few keys are spread over the cores.
    groups = max(-(-n // ASKED), min(n, 2 * held.sparkSession.sparkContext.defaultParallelism))
    frame = others.select(*names, F.pmod("fr_first", F.lit(groups)).alias("batch_id"))
    if count_column:
        asked, schema = spec.with_(select=f"COUNT(*) AS {factory.dialect.quote(count_column)}"), held.schema
    else:
        keys = ", ".join(f"{k} AS {factory.dialect.quote(n)}" for k, n in zip(spec.keys, names))
        asked, schema = spec.with_(select=f"DISTINCT {keys}"), StructType([held.schema[n] for n in names])
    merged = fetch_batches(Batches(frame, n, groups, ASKED), factory, asked, schema, batch_column=None, per_key=bool(count_column))
    return marked.where("fr_alike = 1").select(*merged.columns).unionByName(merged)
