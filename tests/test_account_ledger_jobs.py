"""Account, feed, ledger and branch jobs against reference SQL over the same landed files."""

import pytest

from compare import assert_same, duck
from dimweave.plans import accounts, accounts_sql, facts, ledger, ledger_sql

CASES = [
    (accounts.feed_dedup, accounts_sql.UNIQUE_FEED),
    (accounts.expire_versions, accounts_sql.EXPIRED_CURRENT),
    (accounts.scd2_transactional, accounts_sql.TRANSACTIONAL_LOAD),
    (accounts.scd2_transactional_no_effective, accounts_sql.TRANSACTIONAL_LOAD_AT_LOAD_TIME),
    (accounts.scd2_transactional_tracked_status, accounts_sql.TRANSACTIONAL_TRACKED_STATUS),
    (accounts.scd2_late_event_splice, accounts_sql.EVENTS_IN_HISTORY),
    (accounts.account_status_as_known, accounts_sql.STATUS_AS_KNOWN),
    (accounts.sequence_versions, accounts_sql.FEED_VERSION_CHAIN),
    (accounts.latest_status_per_account, accounts_sql.LATEST_STATUS),
    (accounts.late_event_report, accounts_sql.LATE_EVENTS),
    (accounts.status_dwell_time, accounts_sql.DWELL_BY_STATUS),
    (accounts.hot_key_report, accounts_sql.HOT_ACCOUNTS),
    (accounts.orphan_account_postings, accounts_sql.ORPHAN_POSTINGS),
    (accounts.legacy_target_repair, accounts_sql.REPAIRED_AUDIT),
    (accounts.rehash_target, accounts_sql.REHASHED),
    (accounts.sink_overwrite_target, accounts_sql.SETTLED_FLAGS),
    (accounts.ledger_status_as_of_join, accounts_sql.POSTING_STATUS_AS_OF),
    (facts.account_month_end_balances, accounts_sql.MONTH_END_BALANCES),
    (facts.restate_ledger_facts, accounts_sql.RESTATED_POSTINGS),
    (ledger.conform_int, ledger_sql.POSTING_NUMBERS),
    (ledger.conform_double, ledger_sql.POSTING_AMOUNTS),
    (ledger.conform_custom_formats, ledger_sql.POSTING_DATES),
    (ledger.conform_null_report, ledger_sql.DATE_CONVERSION_LOSSES),
    (ledger.load_append, ledger_sql.CONVERTED_POSTINGS),
    (ledger.load_truncate, ledger_sql.CONVERTED_BRANCHES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)
