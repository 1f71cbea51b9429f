"""Jobs on the staged general-ledger postings, the branch reference list and the control table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.functions.conform import conform, convert, parse_date, parse_integer, parse_number, parse_timestamp
from dimweave.plans import loads, quarantine
from dimweave.plans.dataset import BRANCH_SCHEMA, BY_FLAG, LEDGER_SCHEMA, context, landed, provision

LEDGER = "dw.ledger"
BRANCH = "dw.branch"
DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def control(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "load_control")


def specs(spark: SparkSession, folder: str) -> list[loads.LoadSpec]:
    return loads.read_specs(control(spark, folder))


def spec_for(spark: SparkSession, folder: str, target: str) -> loads.LoadSpec | None:
    found = [s for s in specs(spark, folder) if s.target.strip().lower() == target]
    return found[0] if found else None


def ledger_formats(spark: SparkSession, folder: str) -> dict[str, str]:
    """Per-column patterns of the ledger's load spec."""
    spec = spec_for(spark, folder, LEDGER)
    return spec.formats if spec else {}


def branch_formats(spark: SparkSession, folder: str) -> dict[str, str]:
    spec = spec_for(spark, folder, BRANCH)
    return spec.formats if spec else {}


def ledger_extract(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "ledger_extract")


# ------------------------------------------------------------------ conversion
def conform_int(spark: SparkSession, folder: str) -> DataFrame:
    """Posting and account numbers as 64-bit integers; junk or overflow fails the job."""
    x = ledger_extract(spark, folder)
    return x.select("posting_id", "acct_id",
                    parse_integer(F.col("posting_id"), name="posting_id").alias("posting_id_num"),
                    parse_integer(F.col("acct_id"), name="acct_id").alias("acct_id_num"))


def conform_double(spark: SparkSession, folder: str) -> DataFrame:
    x = ledger_extract(spark, folder)
    return x.select("posting_id", F.col("amount").alias("amount_text"),
                    parse_number(F.col("amount"), T.DoubleType(), "amount").alias("amount"))


def conform_custom_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger date and time text read with the patterns of the ledger's load spec."""
    formats = ledger_formats(spark, folder)
    x = ledger_extract(spark, folder)
    return x.select("posting_id",
                    parse_timestamp(F.col("posted_at"), formats.get("posted_at")).alias("posted_at"),
                    parse_date(F.col("value_date"), formats.get("value_date"), context().window_start).alias("value_date"))


def conform_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per spec and converted date or time column: rows, non-NULL texts, and texts lost to NULL.

    Each source is scanned once, with every count of its columns in one aggregation.
    """
    wh = provision(spark, folder, writable=False)
    ctx = context()
    parts = []
    for spec in specs(spark, folder):
        if not wh.exists(spec.target) or not wh.exists(spec.source):
            continue
        target, source = wh.read(spec.target), wh.read(spec.source)
        src_by_name = {c.lower(): c for c in source.columns}
        dated = [f for f in target.schema.fields
                 if f.name.lower() not in ctx.audit.lowered() and isinstance(f.dataType, DATE_TYPES)
                 and f.name.lower() in src_by_name]
        if not dated:
            continue
        formats = spec.formats
        pairs = source.select(
            *[F.col(f"`{src_by_name[f.name.lower()]}`").alias(f"__raw{i}") for i, f in enumerate(dated)],
            *[convert(F.col(f"`{src_by_name[f.name.lower()]}`"), source.schema[src_by_name[f.name.lower()]].dataType,
                      f.dataType, f.name, formats.get(f.name.lower()), ctx.window_start).alias(f"__val{i}")
              for i, f in enumerate(dated)])
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i in range(len(dated)):
            raw, val = F.col(f"__raw{i}"), F.col(f"__val{i}")
            aggs += [F.count(raw).alias(f"text{i}"), F.count(F.when(raw.isNotNull() & val.isNull(), True)).alias(f"lost{i}")]
        counts = pairs.agg(*aggs)
        if dated:
            lines = [F.struct(F.lit(spec.source).alias("source"), F.lit(f.name).alias("column_name"),
                              F.col("rows").cast("bigint").alias("rows"), F.col(f"text{i}").cast("bigint").alias("text_rows"),
                              F.col(f"lost{i}").cast("bigint").alias("lost")) for i, f in enumerate(dated)]
            parts.append(counts.select(F.inline(F.array(*lines))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ loads
def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the converted staged postings to dw.ledger."""
    wh = provision(spark, folder, dimensions=(), declared={LEDGER: LEDGER_SCHEMA})
    rows = conform(wh.read("stage.ledger_extract"), LEDGER_SCHEMA, ledger_formats(spark, folder),
                   context().window_start)
    wh.append_once(LEDGER, rows, context().batch_id)
    return wh.read(LEDGER)


def load_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Replace all rows of dw.branch by the converted staged branch list."""
    wh = provision(spark, folder, dimensions=(), declared={BRANCH: BRANCH_SCHEMA})
    return truncate_branch(wh, spark, folder)


def truncate_branch(wh, spark: SparkSession, folder: str) -> DataFrame:
    rows = conform(wh.read("stage.branch_ref"), BRANCH_SCHEMA, branch_formats(spark, folder), context().window_start)
    wh.replace(BRANCH, rows)
    return wh.read(BRANCH).select(*[f.name for f in BRANCH_SCHEMA.fields])


# ------------------------------------------------------------------ control table
def validate_load_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Per control-table row, whether the load can run and the rules it breaks."""
    wh = provision(spark, folder, writable=False)
    return loads.validate(wh, specs(spark, folder), context())


def multi_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run every control-table job in seq order and report source and target row counts."""
    wh = provision(spark, folder, partition_by=BY_FLAG)
    report = loads.run_loads(wh, specs(spark, folder), context())
    return report.select("seq", "target", "strategy", "rows_in", "rows_out")


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run every control-table job on its good source rows and report the problems of all others."""
    wh = provision(spark, folder, partition_by=BY_FLAG)
    return quarantine.run_with_quarantine(wh, specs(spark, folder), context())
