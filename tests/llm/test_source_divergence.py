import duckdb
import numpy as np
import pytest

from casebook.llm import source_divergence

from ..compare import assert_same


def stated(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    return con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).df()


def test_audit_matches_sql(spark, small_dir):
    assert_same(source_divergence.source_divergence_job(spark, small_dir), stated(small_dir))


def test_audit_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same(source_divergence.source_divergence_job(spark, odd_dir), stated(odd_dir))


def test_blocks_and_flushes_change_nothing(spark, small_dir, monkeypatch):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    monkeypatch.setattr(source_divergence.term_counts, "__defaults__", (50,))
    found = source_divergence.audited(table.withColumnRenamed("n_chars", "term"), block_terms=7)
    assert_same(found, stated(small_dir))


@pytest.mark.parametrize("sizes", [(0, 0), (0, 5), (3, 40), (40, 40)])
def test_merge_equals_dense_difference(sizes):
    rng = np.random.default_rng(4)
    dense, lists = np.tile([[7], [9]], 50), []
    for i, n in enumerate(sizes):
        ids = np.sort(rng.choice(50, n, replace=False))
        dense[i, ids] = rng.integers(1, 100, n)
        lists.append((ids, dense[i, ids]))
    assert source_divergence.merged(*lists, (7, 9), 50) == np.abs(dense[0] - dense[1]).sum()


def test_shares_are_exact():
    n = np.array([0, 1, 12_345_678_901, 999_999_999_995])
    assert source_divergence.shares(n, 999_999_999_999_937, 5).tolist() == [1 + 10**9 * (int(x) + 5) // 999_999_999_999_937 for x in n]
