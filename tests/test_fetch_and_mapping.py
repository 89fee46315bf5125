"""Bound-parameter fetches over SQLite and DuckDB, and row mappers."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fanread import (
    duckdb_file,
    fetch_each,
    map_by_position,
    map_columns,
    map_rows,
    read_partitioned,
    sqlite_file,
)

from .fixtures import duckdb_database, sqlite_database


@pytest.fixture(scope="module")
def lite(tmp_path_factory):
    return sqlite_file(sqlite_database(str(tmp_path_factory.mktemp("lite"))))


@pytest.fixture(scope="module")
def duck(tmp_path_factory):
    return duckdb_file(duckdb_database(str(tmp_path_factory.mktemp("duck"))))


def test_fetch_each_binds_parameters_and_repeats_rows(spark, lite):
    params = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "zz")], "req INT, g STRING")
    out = fetch_each(
        params, lite, "SELECT id FROM partitions WHERE group_a = ?", ["g"],
        schema="id INT", carry=["req"],
    )
    got = sorted((r.req, r.id) for r in out.collect())
    assert got == [(1, i) for i in range(1, 6)] + [(2, i) for i in range(1, 6)]


def test_fetch_each_keeps_awkward_values_bound(spark, lite):
    # Made-up injection-like parameter for the test.
    params = spark.createDataFrame([("x' OR '1'='1",), ("it's",)], "k STRING")
    out = fetch_each(params, lite, "SELECT id FROM awkward_strings WHERE k = ?", ["k"], schema="id INT")
    assert sorted(r.id for r in out.collect()) == [2, 7]


def test_fetch_each_infers_duckdb_schema(spark, duck):
    params = spark.createDataFrame([(0,), (3,)], "lo INT")
    out = fetch_each(params, duck, "SELECT id, value FROM partitions WHERE id > ? AND id <= 4", ["lo"])
    assert out.schema.simpleString() == "struct<id:int,value:float>"
    assert out.count() == 5


def test_factory_read_on_sqlite_with_declared_schema(spark, lite):
    df = read_partitioned(
        spark, lite, "awkward_strings", "k", set_size=3,
        schema="id INT, k STRING", key_frame=spark.createDataFrame([("a",), ("a ",), (None,)], "k STRING"),
    )
    assert sorted(r.id for r in df.collect()) == [8, 9, 11, 14]


def test_map_columns_and_positions(spark, duck):
    rows = read_partitioned(spark, duck, "partitions", "group_a", set_size=2)
    mapped = map_columns(rows, {"id": F.col("id"), "tag": F.concat(F.upper("group_a"), F.lit(":"), F.col("group_b"))})
    assert mapped.where("id = 7").first().tag == "B:1"
    typed = map_by_position(rows, "n BIGINT, g STRING, h INT, v DOUBLE")
    assert typed.schema.simpleString() == "struct<n:bigint,g:string,h:int,v:double>"


def test_python_row_mapper_is_one_to_one(spark, duck):
    rows = read_partitioned(spark, duck, "partitions", "group_a", select="id, group_a")

    def label(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": frame["id"], "label": frame["group_a"] + frame["id"].astype(str)})

    out = map_rows(rows, label, "id INT, label STRING")
    assert out.where("id = 12").first().label == "c12"
    assert out.count() == 20

    def drop_rows(frame):
        return frame.head(0)

    with pytest.raises(Exception, match="one to one"):
        map_rows(rows, drop_rows, "id INT, group_a STRING").collect()


def test_declared_types_differing_from_the_driver(spark, lite):
    df = read_partitioned(
        spark, lite, "partitions", "group_a", schema="id BIGINT, group_a STRING, group_b INT, value DECIMAL(10,2)",
        key_frame=spark.createDataFrame([("a",), ("d",)], "group_a STRING"),
    )
    got = sorted((r.id, str(r.value)) for r in df.collect())
    assert got[0] == (1, "0.50") and got[-1] == (20, "10.00") and len(got) == 10
