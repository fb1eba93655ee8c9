"""Feed-lag and site reports against brute-force answers computed with DuckDB."""

import duckdb
import pytest
from pyspark.sql import functions as F

from videorank.operators import site_of
from videorank.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_feed_lag_report(spark, folder):
    got = {r["source"]: r for r in jobs.stats_feed_lag_report_job(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH once AS (SELECT DISTINCT update_id, source, epoch_us(ts_ingested) - epoch_us(ts_stats_update) AS lag_us,
                                      stats_views FROM '{folder}/stat_updates.parquet')
        SELECT source, count(*), count(*) FILTER (WHERE lag_us > 86400000000), max(lag_us) / 1e6,
               count(*) FILTER (WHERE stats_views < 0), list(lag_us / 1e6 ORDER BY lag_us)
        FROM once GROUP BY source""").fetchall()
    assert set(got) == {r[0] for r in rows}
    for source, n, late, max_lag, negative, lags in rows:
        g = got[source]
        assert (g["snapshots"], g["late_snapshots"], g["negative_views"]) == (n, late, negative)
        assert g["max_lag_seconds"] == pytest.approx(max_lag)
        # The approximate percentile lies within 1% of ranks of the exact one.
        for q, col in ((0.5, "median_lag_seconds"), (0.99, "p99_lag_seconds")):
            lo, hi = lags[max(0, int((q - 0.01) * n) - 1)], lags[min(n - 1, int((q + 0.01) * n))]
            assert lo <= g[col] <= hi


def test_site_of_rolls_spellings_together(spark):
    # Made-up host spellings, for the test.
    df = spark.createDataFrame([(" WWW.Example.com. ",), ("example.com",), ("www.example.com",), (None,),
                                ("sub.www.example.com",)], "host string")
    got = [r[0] for r in df.select(site_of(F.col("host"))).collect()]
    assert got == ["example.com", "example.com", "example.com", None, "sub.www.example.com"]


def test_site_rollup_totals(spark, folder):
    got = jobs.site_rollup_job(spark, folder).agg(F.sum("domain_ids"), F.sum("visits"), F.sum("outbound_links")).first()
    con = duckdb.connect()
    domains, visits, links = con.execute(f"""
        SELECT (SELECT count(*) FROM '{folder}/web_domains.parquet'),
               (SELECT count(DISTINCT visit_id) FROM '{folder}/web_visits.parquet'
                 WHERE domain_id IN (SELECT domain_id FROM '{folder}/web_domains.parquet')),
               (SELECT count(*) FROM '{folder}/web_links.parquet'
                 WHERE from_domain_id IN (SELECT domain_id FROM '{folder}/web_domains.parquet'))""").fetchone()
    assert tuple(got) == (domains, visits, links)
