"""Jobs on the customer dimension and today's customer extract.

Each job takes a session and the landing folder of the data set and returns a DataFrame. Loads
run against a fresh warehouse environment (see ``dataset.provision``) and return the table as
read back after the write. Parameters of the day's load: as of 2024-04-01 00:00:00 UTC, batch
id ``100``, key ``cust_id``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.context import AuditColumns, utc
from dimweave.functions.conform import conform, parse_date, parse_number, parse_timestamp, to_text
from dimweave.functions.fingerprint import fingerprint_of
from dimweave.operators import changes, erase_absent, hybrid, reports, scd, undo_batch, versions
from dimweave.plans.dataset import BY_FLAG, CUSTOMER_KEY, context, landed, provision
from dimweave.sources.warehouse import Warehouse, fresh_namespace, split_copy, work_root

DIM = "dw.customer_dim"
EXTRACT = "stage.cust_extract"
SNAPSHOT_AT = utc(2023, 6, 30)


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "customer_dim")


def extract(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "cust_extract")


def business(spark: SparkSession, folder: str) -> list[str]:
    return versions.business_names(dimension(spark, folder), AuditColumns())


def converted_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The extract converted to the dimension's business schema (the file name is dropped)."""
    schema = versions.business_schema(dimension(spark, folder), AuditColumns())
    return conform(extract(spark, folder), schema, century_start=context().window_start)


def current(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_rows(dimension(spark, folder))


# ------------------------------------------------------------------ conversion
def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The text-typed extract converted to the dimension's business columns and types."""
    return converted_extract(spark, folder)


def conform_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Credit limit text as decimal(12,2), rounded half up; junk or overflow fails."""
    x = extract(spark, folder)
    dtype = dimension(spark, folder).schema["credit_limit"].dataType
    return x.select("cust_id", F.col("credit_limit").alias("credit_limit_text"),
                    parse_number(F.col("credit_limit"), dtype, "credit_limit").alias("credit_limit"))


def conform_date(spark: SparkSession, folder: str) -> DataFrame:
    """Signup dates read as dd-MMM-yy with the two-digit year window of the load."""
    x = extract(spark, folder)
    return x.select("cust_id", F.col("signup_date").alias("signup_text"),
                    parse_date(F.col("signup_date"), None, context().window_start).alias("signup_date"))


def conform_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Last-seen text read with the default timestamp pattern; anything else gives NULL."""
    x = extract(spark, folder)
    return x.select("cust_id", F.col("last_seen").alias("last_seen_text"),
                    parse_timestamp(F.col("last_seen")).alias("last_seen"))


def conform_string(spark: SparkSession, folder: str) -> DataFrame:
    """The typed business columns of the current versions rendered as text."""
    cur = current(spark, folder)
    names = business(spark, folder)
    return cur.select(*[to_text(F.col(n), cur.schema[n].dataType).alias(n) for n in names])


# ------------------------------------------------------------------ operators
def project_business_columns(spark: SparkSession, folder: str) -> DataFrame:
    return versions.business_columns(dimension(spark, folder))


def filter_current(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_rows(dimension(spark, folder))


def filter_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.history_rows(dimension(spark, folder))


def open_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Converted extract rows as new open versions carrying the load's audit values."""
    return versions.open_versions(converted_extract(spark, folder), context())


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every customer version's business values."""
    dim = dimension(spark, folder)
    fields = versions.business_schema(dim, AuditColumns()).fields
    return dim.select("cust_id", "startdate", fingerprint_of(fields).alias("fingerprint"))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return changes.distinct_rows(converted_extract(spark, folder))


def join_key_match(spark: SparkSession, folder: str) -> DataFrame:
    return changes.matched_rows(current(spark, folder), converted_extract(spark, folder), CUSTOMER_KEY)


def join_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    return changes.unchanged_rows(converted_extract(spark, folder), current(spark, folder), CUSTOMER_KEY,
                                  business(spark, folder))


def except_changed(spark: SparkSession, folder: str) -> DataFrame:
    return changes.changed_rows(converted_extract(spark, folder), current(spark, folder), CUSTOMER_KEY,
                                business(spark, folder))


def except_untouched(spark: SparkSession, folder: str) -> DataFrame:
    return changes.untouched_rows(current(spark, folder), converted_extract(spark, folder), CUSTOMER_KEY)


def batch_duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return changes.duplicate_keys(converted_extract(spark, folder), CUSTOMER_KEY)


# ------------------------------------------------------------------ reports
def change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.change_summary(current(spark, folder), converted_extract(spark, folder), CUSTOMER_KEY,
                                  business(spark, folder))


def dimension_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.integrity_check(dimension(spark, folder), CUSTOMER_KEY)


def batch_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batch_audit(dimension(spark, folder))


def version_change_columns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.version_changes(dimension(spark, folder), CUSTOMER_KEY)


def dimension_as_of_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.as_of_snapshot(dimension(spark, folder), SNAPSHOT_AT)


def post_load_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """After the Type 2 merge, whether every batch key's current version equals its batch row."""
    result = scd.scd2(dimension(spark, folder), extract(spark, folder), CUSTOMER_KEY, context())
    return reports.reconcile(result, converted_extract(spark, folder), CUSTOMER_KEY, business(spark, folder))


# ------------------------------------------------------------------ loads
def _merge_and_publish(wh: Warehouse) -> DataFrame:
    ctx = context()
    rows = wh.merge_versions(DIM, lambda versions: scd.scd2(versions, wh.read(EXTRACT), CUSTOMER_KEY, ctx), ctx.batch_id)
    wh.record_load(DIM, ctx.batch_id, "Type2", rows)
    return wh.read(DIM)


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 merge of today's extract into the customer dimension, keeping full history."""
    wh = provision(spark, folder, dimensions=("customer_dim",), declared={}, partition_by=BY_FLAG)
    return _merge_and_publish(wh).select(*dimension(spark, folder).columns)


def scd2_merge_flag_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 2 merge on a dimension stored partitioned by its current flag, which ``scd2_merge`` always does."""
    return scd2_merge(spark, folder)


def scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First Type 2 load of the extract into a new, empty dimension with the same definition."""
    wh = provision(spark, folder, dimensions=(), declared={DIM: dimension(spark, folder).schema})
    return _merge_and_publish(wh)


def scd2_tracked_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 merge where only city and segment changes open versions; others overwrite."""
    return scd.scd2(dimension(spark, folder), extract(spark, folder), CUSTOMER_KEY, context(),
                    tracked=["city", "segment"])


def scd2_full_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 merge of a full snapshot: current customers missing from it are closed."""
    return scd.scd2(dimension(spark, folder), extract(spark, folder), CUSTOMER_KEY, context(), full=True)


def scd1_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 upsert of the extract into a table of current customer attributes."""
    wh = provision(spark, folder, dimensions=(), declared={})
    table = "dw.customer_current"
    wh.create_as(table, versions.business_columns(current(spark, folder)))
    result = scd.scd1(wh.read(table), wh.read(EXTRACT), CUSTOMER_KEY)
    wh.overwrite_from_self(table, result, context().batch_id)
    return wh.read(table)


def scd2_file_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the extract one landed file at a time, each as its own Type 2 batch.

    Files are taken in name order; file n loads with as_of = 2024-04-01 plus n hours and batch
    id = the file name without ``.csv``. Each result is written once and logged before the next
    file reads it, so a rerun resumes after the last finished file.
    """
    wh = provision(spark, folder, dimensions=("customer_dim",), declared={})
    return load_files_in_order(wh, DIM, EXTRACT, "src_file")


def load_files_in_order(wh: Warehouse, table: str, source: str, file_column: str) -> DataFrame:
    # The rows are split by file once; each file's load then reads only its own folder.
    src = split_copy(wh.read(source), file_column)
    # The file list is one row per landed file: metadata, small next to the rows themselves.
    names = {r[0] for r in src.select(file_column).distinct().collect()}
    if None in names:
        raise ValueError(f"{source} has rows without {file_column}, which belong to no load")
    files = sorted(names)
    base = context()

    def file_load(n, name):
        batch_id = name[:-4] if name.endswith(".csv") else name
        ctx = base.with_(as_of=base.as_of + timedelta(hours=n), batch_id=batch_id)
        rows = src.filter(F.col(file_column) == name)
        return batch_id, lambda dim: scd.scd2(dim, rows, CUSTOMER_KEY, ctx)

    return wh.apply_in_steps(table, [file_load(n, name) for n, name in enumerate(files)], "Type2")


FAULTY_BATCH = "55"


def undo_load(spark: SparkSession, folder: str) -> DataFrame:
    """Take the faulty load ``55`` back out of the customer dimension and close the holes it leaves."""
    wh = provision(spark, folder, dimensions=("customer_dim",), declared={})
    wh.overwrite_from_self(DIM, undo_batch(wh.read(DIM), CUSTOMER_KEY, FAULTY_BATCH, context()), f"undo_{FAULTY_BATCH}")
    return wh.read(DIM)


# ------------------------------------------------------------------ types 3 to 6
def scd3_previous_value(spark: SparkSession, folder: str) -> DataFrame:
    """Type 3: one row per customer; a segment change moves the old segment to prev_segment."""
    target = versions.business_columns(current(spark, folder)).withColumn("prev_segment", F.lit(None).cast("string"))
    return hybrid.scd3(target, converted_extract(spark, folder), CUSTOMER_KEY, "segment")


def _volatile_split(spark: SparkSession, folder: str):
    cur = versions.business_columns(current(spark, folder))
    return hybrid.scd4(cur, converted_extract(spark, folder), CUSTOMER_KEY, ["segment", "credit_limit"])


def scd4_mini_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Type 4: the mini-dimension of distinct (segment, credit_limit) profiles.

    The base table and the key-to-profile map are written beside it.
    """
    wh = provision(spark, folder, dimensions=(), declared={})
    mini, base, key_map = _volatile_split(spark, folder)
    wh.create_as("dw.customer_base", base)
    wh.create_as("dw.customer_profile_map", key_map)
    wh.create_as("dw.customer_profile", mini)
    return wh.read("dw.customer_profile")


def scd5_current_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type 5: base customers carrying the key of their current profile (kept by Type 1)."""
    wh = provision(spark, folder, dimensions=(), declared={})
    cur = versions.business_columns(current(spark, folder))
    mini, base = hybrid.scd5(cur, converted_extract(spark, folder), CUSTOMER_KEY, ["segment", "credit_limit"])
    wh.create_as("dw.customer_profile", mini)
    wh.create_as("dw.customer_base", base)
    return wh.read("dw.customer_base")


def scd6_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Type 6: the Type 2 merge with each key's current segment on every version."""
    return hybrid.scd6(dimension(spark, folder), extract(spark, folder), CUSTOMER_KEY, "segment", context())


# ------------------------------------------------------------------ catalog and files
def scan_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read dw.customer_dim by its qualified name, exactly as stored."""
    wh = provision(spark, folder, dimensions=("customer_dim",), declared={}, writable=False)
    return wh.read(DIM)


def export_current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current customers as Parquet partitioned by segment and read them back."""
    rows = versions.business_columns(current(spark, folder))
    out = f"{work_root(spark)}/dimweave/exports/customer_current"
    return export_partitioned(rows, out, ["segment"])


def export_partitioned(rows: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace the folder's content with ``rows`` partitioned by ``partition_by``; read it back."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# ------------------------------------------------------------------ maintenance
def dimension_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with consecutive, touching, identical versions merged into one."""
    return reports.compact_versions(dimension(spark, folder), CUSTOMER_KEY)


def dimension_overlap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with each overlapping version ended where its successor starts."""
    return reports.repair_overlaps(dimension(spark, folder), CUSTOMER_KEY)


#: What tells who a customer is; the other columns are kept for statistics.
PERSONAL = ["full_name", "city", "signup_date", "last_seen"]


def erase_departed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the personal data of customers missing from today's extract from all versions.

    The staged copy that the table is replaced from holds erased rows only and is dropped afterwards.
    """
    wh = provision(spark, folder, dimensions=("customer_dim",), declared={})
    return erase_departed(wh, converted_extract(spark, folder))


def erase_departed(wh: Warehouse, present: DataFrame) -> DataFrame:
    wh.overwrite_from_self(DIM, erase_absent(wh.read(DIM), present, CUSTOMER_KEY, PERSONAL, context()), "erase_departed")
    return wh.read(DIM)
