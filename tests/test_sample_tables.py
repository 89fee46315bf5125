"""Partitioned reads of the sample tables equal the tables themselves."""

import os

import duckdb
import pytest

from fanread import duckdb_file, read_partitioned


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, tmp_path_factory):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    path = os.path.join(str(tmp_path_factory.mktemp("sample")), "sample.duckdb")
    con = duckdb.connect(path)
    for t in ("ledger_entries", "grouped_values", "accounts"):
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    con.close()
    return folder, duckdb_file(path)


@pytest.mark.parametrize(
    "table,keys,size",
    [
        ("ledger_entries", ["tenant_code"], 4),
        ("ledger_entries", ["book_code", "period_no"], 5),
        ("ledger_entries", ["fx_rate"], 100),
        ("grouped_values", ["value"], 10),
        ("grouped_values", ["group_a", "group_b"], 3),
        ("accounts", ["account_no"], 50),
        ("accounts", ["closed_at"], 7),
    ],
)
def test_read_equals_table(spark, sample, table, keys, size):
    folder, db = sample
    read = read_partitioned(spark, db, table, keys, set_size=size)
    source = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    assert read.schema == source.schema
    assert read.exceptAll(source).count() == 0
    assert source.exceptAll(read).count() == 0
