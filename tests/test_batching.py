"""Batching laws on generated key sets, checked against a brute-force model."""

from hypothesis import given, settings
from hypothesis import strategies as st

from fanread.plans.batching import assign_batches


@settings(max_examples=12, deadline=None)
@given(
    keys=st.lists(st.one_of(st.none(), st.text(max_size=3)), max_size=60, unique=True),
    size=st.integers(min_value=1, max_value=9),
)
def test_batches_are_consecutive_runs_in_key_order(spark, keys, size):
    frame = spark.createDataFrame([(k,) for k in keys], "k STRING").repartition(5)
    batches = assign_batches(frame, ["k"], size)
    got = {r.k: r.batch_id for r in batches.frame.collect()}
    ordered = sorted(keys, key=lambda k: (k is not None, (k or "").encode("utf-8")))
    expected = {k: i // size for i, k in enumerate(ordered)}
    assert got == expected
    assert batches.n_keys == len(keys)
    assert batches.n_batches == -(-len(keys) // size)


def test_huge_batch_size_gives_one_batch(spark):
    frame = spark.createDataFrame([(i,) for i in range(50)], "k INT")
    b = assign_batches(frame, ["k"], 2**63 - 1)
    assert {r.batch_id for r in b.frame.collect()} == {0}


def test_keys_are_computed_once(spark, tmp_path):
    import os
    import time

    import pyarrow as pa

    marks = str(tmp_path)

    def discover(batches):
        for _ in batches:
            pass
        open(os.path.join(marks, str(time.time_ns())), "w").close()
        yield pa.RecordBatch.from_pydict({"k": [f"k{i}" for i in range(500)]})

    keys = spark.range(0, 1, 1, 1).mapInArrow(discover, "k string")
    b = assign_batches(keys, ["k"], 7)
    b.frame.write.format("noop").mode("overwrite").save()
    b.frame.write.format("noop").mode("overwrite").save()
    assert len(os.listdir(marks)) == 1
    assert (b.n_keys, b.n_batches) == (500, 72)


def test_composite_keys_are_numbered_in_order_across_partitions(spark):
    keys = [(i % 97, str(i)) for i in range(3000)]
    found = assign_batches(spark.createDataFrame(keys, "a INT, b STRING").repartition(7), ["a", "b"], 13)
    assert {(r.a, r.b): r.batch_id for r in found.frame.collect()} == {k: i // 13 for i, k in enumerate(sorted(keys))}
    assert found.n_batches == -(-3000 // 13)
