"""The JDBC path on an in-memory Derby database: one Spark partition per key batch."""

import uuid

import pytest
from pyspark.sql import functions as F

from fanread import JdbcSettings, aggregate_partitions, discover_keys, read_keys, read_partitioned, read_query

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.fixture(scope="module")
def derby(spark):
    name = "fx" + uuid.uuid4().hex[:8]
    url = f"jdbc:derby:memory:{name};create=true"
    props = {"driver": DRIVER}
    # The stand-in grouped table, plus a row whose key differs only by a
    # trailing blank and rows with a NULL integer key.
    rows = [(i, "abcd"[(i - 1) // 5], i % 3, i * 0.5) for i in range(1, 21)]
    rows += [(21, "a ", None, 1.0), (22, "a", None, 2.0)]
    df = spark.createDataFrame(rows, "id INT, group_a STRING, group_b INT, value FLOAT")
    df.write.option("createTableColumnTypes", "group_a VARCHAR(10)").jdbc(url, "partitions", properties=props)
    return JdbcSettings(url=f"jdbc:derby:memory:{name}", driver=DRIVER)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_one_partition_per_batch(spark, derby):
    for size, batches in ((1, 5), (2, 3), (10, 1)):
        df = read_partitioned(
            spark, derby, "partitions", ['"group_a"'], key_names=["group_a"], set_size=size, batch_column="b"
        )
        assert df.rdd.getNumPartitions() == batches
        assert df.count() == 22
        assert df.select("b").distinct().count() == batches


def test_trailing_blank_is_its_own_key(spark, derby):
    keys = discover_keys(spark, derby, "partitions", '"group_a"', key_names=["group_a"])
    assert sorted(r.group_a for r in keys.collect()) == ["a", "a ", "b", "c", "d"]
    df = read_partitioned(spark, derby, "partitions", ['"group_a"'], key_names=["group_a"], batch_column="b")
    labels = df.groupBy("group_a").agg(F.countDistinct("b").alias("n"), F.count("*").alias("rows"))
    got = {r.group_a: r.rows for r in labels.collect()}
    assert got == {"a": 6, "a ": 1, "b": 5, "c": 5, "d": 5}


def test_null_keys_and_filter(spark, derby):
    df = read_partitioned(
        spark, derby, "partitions", ['"group_b"'], key_names=["group_b"], where='"id" < 3 OR "id" > 18'
    )
    assert sorted(r.id for r in df.collect()) == [1, 2, 19, 20, 21, 22]


def test_matches_a_plain_query(spark, derby):
    part = read_partitioned(spark, derby, "partitions", ['"group_a"', '"group_b"'], set_size=4)
    plain = read_query(spark, derby, "SELECT * FROM partitions")
    assert part.exceptAll(plain).count() == 0 and plain.exceptAll(part).count() == 0


def test_select_list_without_keys_and_declared_schema(spark, derby):
    df = read_partitioned(
        spark, derby, "partitions", ['"group_a"'], select='"id" * 2 AS twice',
        schema="twice BIGINT",
    )
    assert df.schema.simpleString() == "struct<twice:bigint>"
    assert sum(r.twice for r in df.collect()) == 2 * (210 + 21 + 22)


def test_per_key_aggregate(spark, derby):
    df = aggregate_partitions(
        spark, derby, "partitions", ['"group_a"'], 'COUNT(*) AS n', key_names=["group_a"], set_size=2
    )
    assert dict((r.group_a, r.N if "N" in df.columns else r.n) for r in df.collect()) == {
        "a": 6, "a ": 1, "b": 5, "c": 5, "d": 5
    }


def test_caller_keys(spark, derby):
    wanted = spark.createDataFrame([("a ",), ("zz",), ("a ",)], "group_a STRING")
    df = read_keys(spark, derby, "partitions", ['"group_a"'], wanted)
    assert [r.id for r in df.collect()] == [21]


def test_split_query_reads_every_row_once(spark, derby):
    df = read_query(spark, derby, "SELECT * FROM partitions", split=('"id"', 4))
    assert df.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in df.collect()) == list(range(1, 23))


def test_nan_keys_are_refused_on_the_literal_path(spark):
    from fanread.sources.dialects import DerbyDialect

    with pytest.raises(ValueError, match="connection factory"):
        DerbyDialect().literal_predicate(["v"], [(float("nan"),)])


def test_orders_by_priority_from_derby(spark):
    """Orders copied into Derby, read with one partition per priority, then summed."""
    import os

    from fanread.sources import jdbc_reader

    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "orders.parquet")
    orders = spark.read.parquet(src).select("o_orderkey", "o_orderpriority", "o_totalprice")
    name = "ord" + uuid.uuid4().hex[:8]
    orders.write.option("createTableColumnTypes", "o_orderpriority VARCHAR(20)").jdbc(
        f"jdbc:derby:memory:{name};create=true", "orders", properties={"driver": DRIVER}
    )
    settings = JdbcSettings(url=f"jdbc:derby:memory:{name}", driver=DRIVER)
    df = read_partitioned(
        spark, settings, "orders", ['"o_orderpriority"'], key_names=["o_orderpriority"], batch_column="b"
    )
    assert df.rdd.getNumPartitions() == 5
    money = F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("double")
    got = df.groupBy("o_orderpriority").agg(F.count("*").alias("n"), money.alias("rev"))
    want = orders.groupBy("o_orderpriority").agg(F.count("*").alias("n"), money.alias("rev"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # far more composite keys than the literal limit: the read switches to ranges
    spec = jdbc_reader.ReadSpec.of("orders", ['"o_orderpriority"', '"o_orderkey"'], set_size=500, key_names=["p", "k"])
    ranges = jdbc_reader.read_partitioned(spark, settings, spec, max_driver_keys=100)
    assert ranges.rdd.getNumPartitions() == -(-orders.count() // 500)
    assert ranges.exceptAll(df.drop("b")).count() == 0 and ranges.count() == orders.count()


@pytest.mark.parametrize("keys", [["k"], ["k", "n"], ["n", "k"]])
def test_text_keys_in_ranges_follow_the_order_of_the_database(spark, keys):
    # Made-up keys: padding, quotes, characters that sort differently by code unit and by code point, and NULL.
    texts = ["a", "a ", "a\t", "A", "it's", "", "\uff01", "\U0001f642", "\U0001f642a", "none", "\ue000", "z"]
    rows = [(i, texts[i % 12], (None, 1, 2)[i % 5 % 3]) for i in range(240)]
    name = "tx" + uuid.uuid4().hex[:8]
    spark.createDataFrame(rows, "id INT, k STRING, n INT").write.option("createTableColumnTypes", "k VARCHAR(10)").jdbc(
        f"jdbc:derby:memory:{name};create=true", "texts", properties={"driver": DRIVER}
    )
    settings = JdbcSettings(url=f"jdbc:derby:memory:{name}", driver=DRIVER)
    options = {"key_names": keys, "set_size": 2, "batch_column": "b", "range_predicates": True}
    exprs = {"k": "NULLIF(\"k\", 'none')", "n": '"n"'}
    got = read_partitioned(spark, settings, "texts", [exprs[k] for k in keys], **options).collect()
    assert sorted(r.id for r in got) == list(range(240))
    batches = {}
    for r in got:
        batches.setdefault(tuple(r.k.rstrip(" ") if k == "k" else r.n for k in keys), set()).add(r.b)
    assert all(len(b) == 1 for b in batches.values()) and len(set().union(*batches.values())) > 4


def test_task_cap_keeps_batch_labels(spark, derby):
    df = read_partitioned(
        spark, derby, "partitions", ['"group_a"'], key_names=["group_a"], batch_column="b", num_tasks=2
    )
    assert df.rdd.getNumPartitions() == 2
    assert df.select("b").distinct().count() == 5
    assert df.groupBy("group_a").agg(F.countDistinct("b").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("key", ["big", "amount", "flag", "d", "ts", "f"])
def test_typed_keys_round_trip_as_literals(spark, key):
    import datetime as dt
    import decimal

    name = "ty" + uuid.uuid4().hex[:8]
    rows = [
        (1, 2**40 + 1, decimal.Decimal("9999999999999999.99"), True, dt.date(2024, 2, 29),
         dt.datetime(2024, 1, 1, 0, 0, 0, 1), 0.1),
        (2, -(2**62), decimal.Decimal("-0.01"), False, dt.date(1970, 1, 1),
         dt.datetime(1999, 12, 31, 23, 59, 59, 999999), -2.5e-300),
        (3, 0, None, None, None, None, None),
        (4, 2**40 + 1, decimal.Decimal("9999999999999999.99"), True, dt.date(2024, 2, 29),
         dt.datetime(2024, 1, 1, 0, 0, 0, 1), 0.1),
    ]
    ddl = "id INT, big BIGINT, amount DECIMAL(18,2), flag BOOLEAN, d DATE, ts TIMESTAMP, f DOUBLE"
    spark.createDataFrame(rows, ddl).write.jdbc(
        f"jdbc:derby:memory:{name};create=true", "typed", properties={"driver": DRIVER}
    )
    settings = JdbcSettings(url=f"jdbc:derby:memory:{name}", driver=DRIVER)
    df = read_partitioned(spark, settings, "typed", [f'"{key}"'], key_names=[key], batch_column="b")
    plain = read_query(spark, settings, "SELECT * FROM typed")
    assert df.drop("b").exceptAll(plain).count() == 0 and plain.exceptAll(df.drop("b")).count() == 0
    assert df.select("b").distinct().count() == 3


def test_count_keys_keeps_blank_padded_keys_apart(spark, derby):
    from fanread import count_keys

    got = {r.group_a: r.n_rows for r in count_keys(spark, derby, "partitions", ['"group_a"'], key_names=["group_a"]).collect()}
    assert got == {"a": 6, "a ": 1, "b": 5, "c": 5, "d": 5}


def test_hot_split_on_jdbc(spark, derby):
    df = read_partitioned(
        spark, derby, "partitions", ['"group_a"'], key_names=["group_a"], batch_column="b",
        hot_split=('"id"', 3, 0.25),
    )
    # only the 'a' key holds at least a quarter of the 22 rows
    assert df.rdd.getNumPartitions() == 5 + 2
    assert df.count() == 22
    # Filter in Python: a Spark filter on a string would be pushed to Derby,
    # which compares with blank padding and would also keep 'a '.
    placed = df.select("group_a", F.spark_partition_id().alias("p")).collect()
    assert len({r.p for r in placed if r.group_a == "a"}) == 3
    assert df.groupBy("group_a").agg(F.countDistinct("b").alias("n")).where("n > 1").count() == 0


def test_many_numeric_keys_use_range_predicates(spark):
    from fanread.plans.spec import ReadSpec
    from fanread.sources import jdbc_reader

    name = "rg" + uuid.uuid4().hex[:8]
    rows = [(i, (i * 7919) % 500 if i % 13 else None) for i in range(1, 2001)]
    spark.createDataFrame(rows, "id INT, k BIGINT").write.jdbc(
        f"jdbc:derby:memory:{name};create=true", "many", properties={"driver": DRIVER}
    )
    settings = JdbcSettings(url=f"jdbc:derby:memory:{name}", driver=DRIVER)
    spec = ReadSpec.of("many", ['"k"'], set_size=7, key_names=["k"])
    # far more keys than the literal limit: the read switches to ranges
    df = jdbc_reader.read_partitioned(spark, settings, spec, batch_column="b", max_driver_keys=10)
    assert df.rdd.getNumPartitions() == -(-501 // 7)
    assert sorted(r.id for r in df.collect()) == list(range(1, 2001))
    per_key = df.groupBy("k").agg(F.countDistinct("b").alias("n")).where("n > 1").count()
    assert per_key == 0
    sizes = df.groupBy("b").agg(F.countDistinct("k").alias("n")).collect()
    assert max(r.n for r in sizes) <= 7


def test_range_predicates_on_request(spark, derby):
    df = read_partitioned(
        spark, derby, "partitions", ['"group_b"'], key_names=["group_b"], set_size=2,
        batch_column="b", range_predicates=True,
    )
    # keys NULL, 0, 1, 2 -> batches {NULL, 0} and {1, 2}
    assert df.rdd.getNumPartitions() == 2 and df.count() == 22
    got = {r.group_b: r.b for r in df.select("group_b", "b").distinct().collect()}
    assert got == {None: 0, 0: 0, 1: 1, 2: 1}
