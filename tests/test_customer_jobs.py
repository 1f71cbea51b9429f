"""Customer jobs against reference SQL over the same landed files."""

import pytest

from compare import assert_same, duck
from dimweave.plans import customer, customer_sql

CASES = [
    (customer.conform_schema, customer_sql.CONVERTED_EXTRACT),
    (customer.conform_decimal, customer_sql.DECIMAL_CREDIT_LIMITS),
    (customer.conform_date, customer_sql.WINDOWED_SIGNUP_DATES),
    (customer.conform_timestamp, customer_sql.LAST_SEEN_TIMESTAMPS),
    (customer.conform_string, customer_sql.CURRENT_AS_TEXT),
    (customer.filter_current, customer_sql.CURRENT_VERSIONS),
    (customer.filter_history, customer_sql.HISTORY_VERSIONS),
    (customer.project_business_columns, customer_sql.BUSINESS_COLUMNS),
    (customer.row_fingerprint, customer_sql.VERSION_FINGERPRINTS),
    (customer.distinct_rows, customer_sql.DISTINCT_CONVERTED),
    (customer.open_versions, customer_sql.NEW_OPEN_VERSIONS),
    (customer.join_key_match, customer_sql.KEY_MATCHED_CURRENT),
    (customer.except_untouched, customer_sql.UNTOUCHED_CURRENT),
    (customer.join_unchanged, customer_sql.UNCHANGED_BATCH_ROWS),
    (customer.except_changed, customer_sql.CHANGED_BATCH_ROWS),
    (customer.batch_duplicate_key_check, customer_sql.DUPLICATE_BATCH_KEYS),
    (customer.change_summary, customer_sql.MERGE_COUNTS),
    (customer.dimension_integrity_check, customer_sql.KEY_INTEGRITY),
    (customer.batch_audit_report, customer_sql.LOADS_BY_BATCH),
    (customer.dimension_as_of_snapshot, customer_sql.VALID_AT_MID_2023),
    (customer.scd2_merge, customer_sql.TYPE2_MERGE),
    (customer.scd2_merge_flag_partitioned, customer_sql.TYPE2_MERGE),
    (customer.undo_load, customer_sql.FAULTY_LOAD_UNDONE),
    (customer.erase_departed_customers, customer_sql.DEPARTED_ERASED),
    (customer.scd2_initial_load, customer_sql.TYPE2_INITIAL_LOAD),
    (customer.scd2_full_snapshot, customer_sql.TYPE2_FULL_SNAPSHOT),
    (customer.scd2_tracked_columns, customer_sql.TRACKED_CITY_SEGMENT),
    (customer.scd6_hybrid, customer_sql.TYPE2_WITH_CURRENT_SEGMENT),
    (customer.scd1_upsert, customer_sql.TYPE1_UPSERT),
    (customer.scd3_previous_value, customer_sql.PREVIOUS_SEGMENT),
    (customer.post_load_reconcile, customer_sql.RECONCILE_AFTER_MERGE),
    (customer.scd4_mini_dimension, customer_sql.PROFILE_MINI_DIMENSION),
    (customer.scd5_current_profile, customer_sql.CURRENT_PROFILE_BASE),
    (customer.version_change_columns, customer_sql.CHANGED_COLUMNS),
    (customer.dimension_compaction, customer_sql.COMPACTED_VERSIONS),
    (customer.dimension_overlap_repair, customer_sql.REPAIRED_OVERLAPS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("job", [customer.scd4_mini_dimension, customer.scd5_current_profile])
def test_written_base_and_profiles_join_back_to_whole_customers(spark, small, monkeypatch, job):
    made, provision = [], customer.provision
    monkeypatch.setattr(customer, "provision", lambda *args, **options: made.append(provision(*args, **options)) or made[0])
    job(spark, small)
    base, profiles = made[0].read("dw.customer_base"), made[0].read("dw.customer_profile")
    assert not {"segment", "credit_limit"} & set(base.columns)
    assert profiles.select("profile_key").distinct().count() == profiles.count()
    if job is customer.scd4_mini_dimension:
        base = base.join(made[0].read("dw.customer_profile_map"), "cust_id")
    else:
        base = base.withColumnRenamed("current_profile_key", "profile_key")
    whole = base.join(profiles, "profile_key").select(*customer_sql.BUSINESS)
    assert_same(whole, duck(small), f"SELECT DISTINCT * FROM ({customer_sql.TYPE1_UPSERT})")
