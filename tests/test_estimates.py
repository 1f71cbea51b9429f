"""Approximate reports stay within their stated error of exact answers computed by DuckDB."""

from compare import duck
from dimweave.plans import accounts


def test_approx_distinct_keys_within_five_percent(spark, small):
    con = duck(small)
    exact = {
        ("cust_extract", "cust_id"): con.execute("SELECT count(DISTINCT cust_id) FROM cust_extract").fetchone()[0],
        ("acct_status_feed", "acct_id"): con.execute("SELECT count(DISTINCT acct_id) FROM acct_status_feed").fetchone()[0],
        ("ledger_extract", "acct_id"): con.execute("SELECT count(DISTINCT acct_id) FROM ledger_extract").fetchone()[0],
    }
    got = {(r.source, r.column_name): r.approx_distinct for r in accounts.approx_distinct_keys(spark, small).collect()}
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= 0.05 * value


def test_feed_lag_quantiles_meet_rank_condition(spark, small):
    con = duck(small)
    lags = con.execute("""
        SELECT channel, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS lag
        FROM (SELECT DISTINCT * FROM acct_status_feed)""").fetchall()
    by_channel = {}
    for channel, lag in lags:
        by_channel.setdefault(channel, []).append(lag)
    out = accounts.feed_lag_quantiles(spark, small).collect()
    assert {r.channel for r in out} == set(by_channel)
    for r in out:
        values = by_channel[r.channel]
        assert r.events == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            share = sum(1 for x in values if x <= v) / len(values)
            assert abs(share - q) <= 0.01 or (share >= q and sum(1 for x in values if x < v) / len(values) <= q)
