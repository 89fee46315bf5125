from fanread.plans.spec import ReadSpec
from fanread.plans.sql import discovery_sql, fetch_sql, key_probe_sql

quote = lambda n: '"' + n + '"'


def test_valid_spec_has_no_problems():
    assert ReadSpec.of("t", ["a"]).problems() == []
    assert ReadSpec.of("t", ["a", "b"], set_size=2**63 - 1, where="null").problems() == []


def test_every_check_fires():
    assert "source is missing or blank" in ReadSpec.of("  ", ["a"]).problems()
    assert "source is missing or blank" in ReadSpec.of(None, ["a"]).problems()
    assert "no partition key given" in ReadSpec.of("t", []).problems()
    assert "no partition key given" in ReadSpec.of("t", None).problems()
    assert "a partition key entry is missing or blank" in ReadSpec.of("t", ["a", ""]).problems()
    assert "a partition key entry is missing or blank" in ReadSpec.of("t", ["a", None]).problems()
    assert "batch size must be at least 1" in ReadSpec.of("t", ["a"], set_size=0).problems()
    assert "batch size must be at least 1" in ReadSpec.of("t", ["a"], set_size=-3).problems()
    assert "select list is empty" in ReadSpec.of("t", ["a"], select=" ").problems()


def test_repeated_and_expression_keys_are_valid():
    spec = ReadSpec.of("t", ["tenant_code", "tenant_code", "MOD(id, 4)"])
    assert spec.problems() == []
    assert spec.names == ("tenant_code", "k1", "k2")


def test_validate_raises_before_any_query():
    import pytest

    with pytest.raises(ValueError, match="batch size"):
        ReadSpec.of("t", ["a"], set_size=0).validate()


def test_discovery_ignores_select_and_keeps_filter_and_prefix():
    spec = ReadSpec.of("big", ["a", "b"], select="x", where="v > 5", prefix_sql="WITH big AS (SELECT 1)")
    sql = discovery_sql(spec, quote)
    assert sql == 'WITH big AS (SELECT 1) SELECT DISTINCT a AS "a", b AS "b" FROM big WHERE (v > 5)'
    assert "1 = 0" in key_probe_sql(spec, quote)


def test_fetch_parenthesises_filter_after_the_keyword():
    spec = ReadSpec.of("t", ["a"], where="x < 3 OR x > 18")
    sql = fetch_sql(spec, "a = ?", quote)
    assert sql == "SELECT * FROM t WHERE (a = ?) AND (x < 3 OR x > 18)"


def test_per_key_fetch_groups_by_the_keys():
    spec = ReadSpec.of("t", ["a"], select="COUNT(*) AS n")
    assert fetch_sql(spec, "a IN (?)", quote, per_key=True) == (
        'SELECT a AS "a", COUNT(*) AS n FROM t WHERE (a IN (?)) GROUP BY a'
    )
