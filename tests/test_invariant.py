"""The read invariant: a partitioned read returns exactly the source multiset."""

import os
import tempfile
from collections import Counter

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fanread import duckdb_file, read_partitioned

# Made-up awkward values for the test: quotes, wildcards, blanks, non-ASCII.
TEXT = st.sampled_from(["a", "a ", "A", "", "it's", "%", "?", "ä", "x' OR '1'='1", None])
ROW = st.tuples(st.integers(-3, 3) | st.none(), TEXT, st.sampled_from([0.5, -0.0, None, float("nan")]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(ROW, max_size=40).flatmap(lambda r: st.just(r + r[: len(r) // 3])),
    keys=st.sampled_from([["i"], ["s"], ["f"], ["s", "i"], ["i", "s", "f"]]),
    size=st.integers(1, 7),
)
def test_partitioned_read_equals_source(spark, rows, keys, size):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "t.duckdb")
    con = duckdb.connect(path)
    con.execute("CREATE TABLE t (i INTEGER, s VARCHAR, f DOUBLE)")
    if rows:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", rows)
    con.close()
    df = read_partitioned(spark, duckdb_file(path), "t", keys, set_size=size, batch_column="b")

    def norm(r):
        return tuple("nan" if isinstance(v, float) and v != v else (0.0 if v == 0 else v) for v in r)

    got = df.collect()
    assert Counter(norm(r[:3]) for r in got) == Counter(norm(r) for r in rows)
    labels = {}
    for r in got:
        key = norm(tuple(r[c] for c in keys))
        assert labels.setdefault(key, r["b"]) == r["b"]
    n_keys = len(labels)
    assert len(set(labels.values())) == -(-n_keys // size)
