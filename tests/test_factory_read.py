"""Partitioned reads through a DuckDB connection factory, checked against plain reads."""

import pytest
from pyspark.sql import functions as F

from fanread import (
    aggregate_partitions,
    count_rows,
    discover_keys,
    duckdb_file,
    partition_plan,
    read_keys,
    read_partitioned,
    read_query,
)

from .fixtures import duckdb_database


@pytest.fixture(scope="module")
def db(tmp_path_factory):
    return duckdb_file(duckdb_database(str(tmp_path_factory.mktemp("duck"))))


def same_multiset(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def plain(spark, db, table, select="*"):
    return read_query(spark, db, f"SELECT {select} FROM {table}")


# keys, filter, set size -> distinct keys, batches, rows
CASES = [
    (["group_a"], None, 1, 4, 4, 20),
    (["group_a"], None, 3, 4, 2, 20),
    (["group_a"], None, 10, 4, 1, 20),
    (["group_a", "group_b"], None, 1, 12, 12, 20),
    (["group_a", "group_b"], None, 5, 12, 3, 20),
    (["group_a"], "value > 5", 1, 2, 2, 10),
    (["group_a"], "id < 3 OR id > 18", 1, 2, 2, 4),
    (["group_a"], "id < 0", 1, 0, 0, 0),
]


@pytest.mark.parametrize("keys,where,size,n_keys,n_batches,n_rows", CASES)
def test_partitions_table(spark, db, keys, where, size, n_keys, n_batches, n_rows):
    df = read_partitioned(spark, db, "partitions", keys, set_size=size, where=where, batch_column="batch_id")
    assert df.columns == ["id", "group_a", "group_b", "value", "batch_id"]
    assert df.count() == n_rows
    assert discover_keys(spark, db, "partitions", keys, where=where).count() == n_keys
    assert df.select("batch_id").distinct().count() == n_batches
    # no key tuple spans two batches
    spans = df.groupBy(*keys).agg(F.countDistinct("batch_id").alias("n")).where("n > 1").count()
    assert spans == 0
    expected = plain(spark, db, "partitions" + (f" WHERE {where}" if where else ""))
    same_multiset(df.drop("batch_id"), expected)


def test_null_keys_lose_no_row(spark, db):
    df = read_partitioned(spark, db, "null_keys", ["k1", "k2"], set_size=2, batch_column="b")
    same_multiset(df.drop("b"), plain(spark, db, "null_keys"))
    assert df.select("b").distinct().count() == 3  # 5 distinct tuples, 2 per batch


def test_awkward_strings_match_only_themselves(spark, db):
    for size in (1, 3, 100):
        df = read_partitioned(spark, db, "awkward_strings", "k", set_size=size, batch_column="b")
        same_multiset(df.drop("b"), plain(spark, db, "awkward_strings"))
    keys = discover_keys(spark, db, "awkward_strings", "k")
    assert keys.count() == 13


@pytest.mark.parametrize("key", ["big", "amount", "flag", "d", "ts", "f"])
def test_typed_keys(spark, db, key):
    df = read_partitioned(spark, db, "typed_keys", key, set_size=1, batch_column="b")
    same_multiset(df.drop("b"), plain(spark, db, "typed_keys"))
    assert df.where(F.col("b").isNull()).count() == 0


def test_float_keys_with_nan_infinities_and_signed_zero(spark, db):
    df = read_partitioned(spark, db, "floats", "v", set_size=2)
    assert df.count() == 8
    assert df.where(F.isnan("v")).count() == 2
    assert df.where(F.col("v").isNull()).count() == 1


def test_duplicates_keep_multiplicity(spark, db):
    df = read_partitioned(spark, db, "duplicates", "k")
    same_multiset(df, plain(spark, db, "duplicates"))
    assert df.count() == 7


def test_select_list_without_keys_and_expression_keys(spark, db):
    df = read_partitioned(spark, db, "partitions", ["id % 4"], set_size=2, select="id * 10 AS tens")
    assert sorted(r.tens for r in df.collect()) == [i * 10 for i in range(1, 21)]


def test_subquery_and_cte_sources(spark, db):
    sub = read_partitioned(spark, db, "(SELECT id, group_a FROM partitions WHERE id > 10) q", "group_a")
    assert sub.count() == 10
    cte = read_partitioned(
        spark, db, "small", "group_a", set_size=2,
        prefix_sql="WITH small AS (SELECT * FROM partitions WHERE id <= 5)",
    )
    assert cte.count() == 5


def test_declared_schema_casts_in_the_task(spark, db):
    df = read_partitioned(spark, db, "partitions", "group_a", select="id, value", schema="id BIGINT, value DOUBLE")
    assert df.schema.simpleString() == "struct<id:bigint,value:double>"
    assert df.agg(F.sum("id")).first()[0] == 210


def test_empty_source_keeps_its_schema(spark, db):
    df = read_partitioned(spark, db, "empty_t", "k", batch_column="b")
    assert df.count() == 0
    assert df.columns == ["id", "k", "b"]
    assert count_rows(df).first()["n_rows"] == 0


def test_per_key_aggregate_whatever_the_batch_size(spark, db):
    for size in (1, 3):
        df = aggregate_partitions(
            spark, db, "partitions", "group_a", "COUNT(*) AS n, SUM(id) AS s", set_size=size
        )
        got = {r.group_a: (r.n, r.s) for r in df.collect()}
        assert got == {"a": (5, 15), "b": (5, 40), "c": (5, 65), "d": (5, 90)}


def test_redistribution_spreads_rows(spark, db):
    df = read_partitioned(spark, db, "skewed", "k", set_size=4, redistribute=8)
    assert df.rdd.getNumPartitions() == 8
    sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) <= 40
    same_multiset(df, plain(spark, db, "skewed"))


def test_split_reads_a_hot_key_in_several_tasks(spark, db):
    hot = spark.createDataFrame([("hot",)], "k STRING")
    df = read_keys(spark, db, "skewed", "k", hot, split=("id", 4), batch_column="b")
    assert df.count() == 180
    assert df.select(F.spark_partition_id()).distinct().count() == 4
    same_multiset(df.drop("b"), plain(spark, db, "skewed WHERE k = 'hot'"))


def test_caller_keys_match_null_safely_and_do_not_repeat_rows(spark, db):
    wanted = spark.createDataFrame([("x", 1), ("x", 1), (None, None), ("zz", 9)], "k1 STRING, k2 INT")
    df = read_keys(spark, db, "null_keys", ["k1", "k2"], wanted, set_size=2)
    assert sorted(r.id for r in df.collect()) == [1, 4, 5, 7]


def test_partition_plan_laws(spark, db):
    plan = partition_plan(spark, db, "partitions", ["group_a", "group_b"], set_size=5).collect()
    sizes = sorted(r.n_keys for r in plan)
    assert sizes == [2, 5, 5] and len({r.batch_id for r in plan}) == 3


def test_one_task_per_batch(spark, db):
    df = read_partitioned(spark, db, "partitions", "group_b", one_task_per_batch=True)
    assert df.rdd.getNumPartitions() == 3


def test_invalid_reads_raise_before_any_query(spark, db):
    with pytest.raises(ValueError, match="batch size"):
        read_partitioned(spark, db, "partitions", "group_a", set_size=0)
    with pytest.raises(ValueError, match="no connection"):
        read_partitioned(spark, None, "partitions", "group_a")
    with pytest.raises(ValueError, match="partition key"):
        read_partitioned(spark, db, "partitions", [])


def test_hot_keys_are_split_and_no_row_changes(spark, db):
    from fanread import read_splitting_hot_keys

    df = read_splitting_hot_keys(spark, db, "skewed", "k", "id", parts=4, min_share=0.5, set_size=3, batch_column="b")
    assert df.where("k = 'hot'").select("b").distinct().count() == 1
    df = df.drop("b")
    same_multiset(df, plain(spark, db, "skewed"))
    hot_parts = df.where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert hot_parts == 4


def test_split_discovery_finds_the_same_keys(spark, db):
    one = discover_keys(spark, db, "null_keys", ["k1", "k2"])
    many = discover_keys(spark, db, "null_keys", ["k1", "k2"], split=("id", 3))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    df = read_partitioned(spark, db, "partitions", "group_a", discovery_split=("id", 4), batch_column="b")
    assert df.count() == 20 and df.select("b").distinct().count() == 4


def test_split_query_reads_every_row_once(spark, db):
    df = read_query(spark, db, "SELECT id, k FROM skewed", split=("id", 5))
    assert df.rdd.getNumPartitions() == 5
    assert sorted(r.id for r in df.collect()) == list(range(1, 201))


def test_count_keys_in_one_or_many_statements(spark, db):
    from fanread import count_keys

    one = {r.k1: r.n_rows for r in count_keys(spark, db, "null_keys", "k1").collect()}
    many = {r.k1: r.n_rows for r in count_keys(spark, db, "null_keys", "k1", split=("id", 3)).collect()}
    assert one == many == {"x": 3, None: 3, "": 1}


def test_hot_split_spreads_statements_evenly(spark, db):
    from fanread import read_splitting_hot_keys

    df = read_splitting_hot_keys(
        spark, db, "skewed", "k", "id", parts=4, min_share=0.5, one_task_per_batch=True, batch_column="b"
    )
    # 21 keys: 20 cold batches and one hot batch in 4 parts -> 24 statements, one per task
    assert df.rdd.getNumPartitions() == 24
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert sorted(sizes) == [1] * 20 + [40, 40, 50, 50]
    same_multiset(df.drop("b"), plain(spark, db, "skewed"))


@pytest.mark.parametrize("keys", [["value > 5"], ["group_a", "value > 5"]])
def test_comparison_as_a_key(spark, db, keys):
    names = [f"k{i}" for i in range(len(keys))]
    df = read_partitioned(spark, db, "partitions", keys, key_names=names, set_size=2)
    same_multiset(df, plain(spark, db, "partitions"))


def test_declared_schema_must_have_all_columns(spark, db):
    with pytest.raises(Exception, match="declared schema has 2 columns, the result has 4"):
        read_partitioned(spark, db, "partitions", "group_a", schema="id int, group_a string").collect()


@pytest.mark.parametrize("option", [{"split": ("id", 2)}, {"hot_split": ("id", 2, 0.1)}])
def test_per_key_select_refuses_to_be_split(spark, db, option):
    with pytest.raises(ValueError, match="per key"):
        aggregate_partitions(spark, db, "partitions", "group_a", "COUNT(*) AS n", **option)
