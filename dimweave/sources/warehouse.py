"""Catalog tables addressed by database-qualified names, and the writes loads make to them.

A ``Warehouse`` resolves the ``db.table`` names of load specs to tables of the session
catalog. Logical databases can carry a namespace prefix, so that several environments
(or independent runs) share one catalog without touching each other's tables.

Writes:

* ``append`` adds rows without rewriting earlier files;
* ``replace`` swaps all rows of a table for new ones, keeping the table's definition and
  partitioning (old partitions are dropped);
* ``overwrite_from_self`` replaces a table with a result computed from that same table. Spark
  refuses to overwrite a table it is reading, so the result is first staged durably as a
  managed table under the warehouse root, then published from the staged copy; the staged
  copy is dropped only after the publish succeeded. If a run dies during the publish, a
  rerun finds the staged copy and publishes it again instead of recomputing.
* ``merge_versions`` does the same for merges of versioned tables. Where the table is partitioned by
  its current flag, files of closed versions are neither read nor rewritten.
* ``apply_in_steps`` applies an ordered chain of loads, each to the previous one's result. Each
  step's result is written once, as a snapshot table, and logged before the next step reads it;
  only the last snapshot is published into the table. A rerun resumes after the last logged step.
* ``apply_changes_in_steps`` does the same for a chain of merges of dated changes. A step reads and writes
  only versions of the keys that it changes, so its cost does not depend on the size of the table.

Every finished load is recorded in a load log table with its target and batch id, so that a
restarted run can skip what is done.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.context import CURRENT_FLAG, AuditColumns

#: Fingerprints take most of a versioned table; this codec halves them.
CODEC = "zstd"
LOG_TABLE = "load_log"
LOG_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])
FINISHED, STAGED, STEPPED = "finished", "staged", "stepped"

#: Of versions between steps: the step that next changes their key, the attempt that wrote them, and whether no step will.
DUE, WRITTEN_BY, SETTLED = "__due", "__written_by", "__settled"


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged results, stream checkpoints and warehouse databases.

    It is the cluster's ``spark.checkpoint.dir``; a session without one falls back to its
    warehouse directory. On a cluster that must not be a local folder, which other machines do not see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"{root} may be local to one machine: set spark.checkpoint.dir to a folder that all share")
    return root.rstrip("/")


def durable(df: DataFrame) -> DataFrame:
    """``df`` materialized on shared storage, with its lineage cut.

    Uses the context's checkpoint directory when one is set; otherwise writes Parquet under the
    shared work root and reads it back. Either way a lost executor does not force a recompute
    of everything upstream.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return stored(df)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to shared storage; what reads it takes only the columns it needs."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/dimweave/materialized/{uuid.uuid4().hex}"
    df.write.option("compression", CODEC).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_copy(df: DataFrame, by: str) -> DataFrame:
    """``df`` written once to shared storage partitioned by its column ``by``, and read back.

    A chain of loads that each take the rows of one value of ``by`` then reads only that
    value's folder (partition pruning) instead of scanning all of ``df`` once per load.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/dimweave/materialized/{uuid.uuid4().hex}"
    df.write.partitionBy(by).parquet(path)
    # The stored schema, so that partition values are not re-typed from their folder names.
    schema = T.StructType([f for f in df.schema.fields if f.name != by] + [df.schema[by]])
    return spark.read.schema(schema).parquet(path)


def counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Runs ``write`` on ``df`` and returns how many rows it wrote, counted on their way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get.get("rows", 0)


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def split_name(name: str) -> tuple[str, str]:
    """``db.table`` -> (db, table); both parts must be plain identifiers."""
    parts = name.strip().split(".")
    if len(parts) != 2:
        raise ValueError(f"table name must be database-qualified: {name!r}")
    return _ident(parts[0].strip()), _ident(parts[1].strip())


class Warehouse:
    """Database-qualified tables of one environment."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str = ""):
        self.spark = spark
        self.root = (root or f"{work_root(spark)}/dimweave").rstrip("/")
        self.namespace = namespace
        self._databases: set[str] = set()

    # ----------------------------------------------------------------- names
    def database(self, db: str) -> str:
        return f"{self.namespace}{_ident(db)}".lower()

    def table_name(self, name: str) -> str:
        db, table = split_name(name)
        return f"`{self.database(db)}`.`{table.lower()}`"

    def ensure_database(self, db: str) -> str:
        physical = self.database(db)
        if physical not in self._databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{physical}` LOCATION '{self.root}/{physical}.db'")
            self._databases.add(physical)
        return physical

    def exists(self, name: str) -> bool:
        db, table = split_name(name)
        return self.spark.catalog.tableExists(f"`{self.database(db)}`.`{table.lower()}`")

    # ----------------------------------------------------------------- reads
    def read(self, name: str) -> DataFrame:
        """Full scan of a table with its stored schema; nothing is inferred from data."""
        if not self.exists(name):
            raise ValueError(f"table {name!r} does not exist")
        return self.spark.table(self.table_name(name))

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    def partition_columns(self, name: str) -> list[str]:
        db, table = split_name(name)
        cols = self.spark.catalog.listColumns(f"`{self.database(db)}`.`{table.lower()}`")
        return [c.name for c in cols if c.isPartition]

    # ----------------------------------------------------------------- definitions
    def register_files(self, name: str, path: str, fmt: str = "parquet") -> None:
        """Declare an external table over existing files (no data is copied)."""
        db, _ = split_name(name)
        self.ensure_database(db)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} USING {fmt} LOCATION '{path}'")

    def create(self, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
        """Create an empty managed table with the given definition."""
        db, _ = split_name(name)
        self.ensure_database(db)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({cols}) USING parquet OPTIONS (compression '{CODEC}'){parts}")

    def create_as(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Create a managed table holding ``df``'s rows (replacing any table of that name)."""
        db, _ = split_name(name)
        self.ensure_database(db)
        writer = df.write.mode("overwrite").format("parquet").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table_name(name))

    # ----------------------------------------------------------------- writes
    def _aligned(self, name: str, df: DataFrame) -> DataFrame:
        """``df``'s columns matched to the table's by name ignoring case, in table order."""
        by_name = {c.lower(): c for c in df.columns}
        table_cols = self.read(name).columns
        missing = [c for c in table_cols if c.lower() not in by_name]
        if missing:
            raise ValueError(f"result lacks columns {missing} of {name}")
        return df.select(*[F.col(f"`{by_name[c.lower()]}`").alias(c) for c in table_cols])

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the table; earlier files are left as they are."""
        self._aligned(name, df).write.insertInto(self.table_name(name), overwrite=False)

    def replace(self, name: str, df: DataFrame) -> int:
        """Replace every row of the table, keeping its definition; old partitions are dropped.

        ``df`` must not read from the table itself (see ``overwrite_from_self``). Returns the number of rows.
        """
        return counted(self._aligned(name, df), lambda rows: rows.write.option("partitionOverwriteMode", "static")
                       .insertInto(self.table_name(name), overwrite=True))

    def staged_name(self, name: str, batch_id: str) -> str:
        db, table = split_name(name)
        token = re.sub(r"[^A-Za-z0-9_]", "_", str(batch_id))
        return f"`{self.database('staging')}`.`{self.database(db)}__{table.lower()}__{token}`"

    def has_staged(self, name: str, batch_id: str) -> bool:
        staged = self.staged_name(name, batch_id)
        return self.spark.catalog.tableExists(staged)

    def overwrite_from_self(self, name: str, df: DataFrame, batch_id: str) -> int:
        """Replace a table with a result derived from it, through a durable staged copy.

        If an earlier run of this batch died with its copy complete, that copy is published:
        the table may be half replaced by then, so ``df`` could no longer be derived from it.
        Returns the number of rows.
        """
        if not self.has_staged(name, batch_id):
            self.stage(name, df, batch_id)
        return self.publish_staged(name, batch_id)

    def merge_versions(self, name: str, derive: Callable[[DataFrame], DataFrame], batch_id: str,
                       audit: AuditColumns | None = None) -> int:
        """Apply a merge that closes and opens versions, and return the table's number of rows.

        ``derive`` maps versions to their next state and must pass closed ones on as they are. If the table
        is partitioned by its current flag, ``derive`` gets the current versions only. Those that it closes
        are added to the closed ones, whose files stay, and the others replace the current ones. A load then
        writes as much as there are current versions, however long the history is. Other tables are
        replaced whole.

        A run that died is taken up where it stopped: the staged copy knows how many closed versions there
        were before it. One writer per table is assumed.
        """
        flag = (audit or AuditColumns()).flag
        if [c.lower() for c in self.partition_columns(name)] != [flag.lower()]:
            return self.overwrite_from_self(name, derive(self.read(name)), batch_id)
        is_current = F.col(f"`{flag}`").eqNullSafe(CURRENT_FLAG)
        staged = self.staged_name(name, batch_id)
        if not self.has_staged(name, batch_id):
            before = self.read(name).where(~is_current).count()  # of whole partitions: read from the files' footers
            merged = self._aligned(name, derive(self.read(name).where(is_current)))
            self._write_whole(staged, merged, {"closed_before": before})
        notes = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {staged}").collect()}
        before, rows = int(notes["closed_before"]), self.spark.table(staged)
        now = self.read(name).where(~is_current).count()
        if now == before:
            self.append(name, rows.where(~is_current))
        elif now != before + (added := rows.where(~is_current).count()):
            raise RuntimeError(f"{name} holds {now} closed versions; expected {before} or {before + added} for batch {batch_id}")
        columns = ", ".join(f"`{c}`" for c in rows.columns if c.lower() != flag.lower())
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.table_name(name)} PARTITION (`{flag}` = '{CURRENT_FLAG}') "
                       f"SELECT {columns} FROM {staged} WHERE `{flag}` = '{CURRENT_FLAG}'")
        self.spark.sql(f"DROP TABLE IF EXISTS {staged}")
        return before + int(notes["rows"])

    def stage(self, name: str, df: DataFrame, batch_id: str) -> None:
        self._write_whole(self.staged_name(name, batch_id), self._aligned(name, df))

    def _write_whole(self, table: str, df: DataFrame, notes: dict[str, object] | None = None) -> None:
        """Write a staging table that exists only once it is complete, with its number of ``rows`` and ``notes``.

        Each attempt has a name of its own, so what a dead run left behind is never in the way.
        """
        self.ensure_database("staging")
        attempt = f"{table[:-1]}__{uuid.uuid4().hex}`"
        rows = counted(df, lambda seen: seen.write.format("parquet").option("compression", CODEC).saveAsTable(attempt))
        properties = ", ".join(f"'{k}' = '{v}'" for k, v in {"rows": rows, **(notes or {})}.items())
        self.spark.sql(f"ALTER TABLE {attempt} SET TBLPROPERTIES ({properties})")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"ALTER TABLE {attempt} RENAME TO {table}")

    def publish_staged(self, name: str, batch_id: str) -> int:
        staged = self.staged_name(name, batch_id)
        rows = self.replace(name, self.spark.table(staged))
        self.spark.sql(f"DROP TABLE IF EXISTS {staged}")
        return rows

    def step_name(self, name: str, batch_id: str) -> str:
        db, table = split_name(name)
        token = re.sub(r"[^A-Za-z0-9_]", "_", str(batch_id))
        return f"`{self.database('staging')}`.`{self.database(db)}__{table.lower()}__step__{token}`"

    def _drop_step(self, name: str, batch_id: str | None) -> None:
        if batch_id is not None:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.step_name(name, batch_id)}")

    def apply_in_steps(self, name: str, steps: list, strategy: str) -> DataFrame:
        """Apply ``steps`` (ordered ``(batch_id, derive)`` pairs) to a table, each on the last result.

        ``derive`` maps the table as it stands after the previous step to its next state. Each
        result is written once, as a snapshot under the staging database, and logged as a step
        before the next step reads it, so every step reads a persisted table and lineage never
        grows with the number of steps. Only the last snapshot is published into the table.

        A rerun skips steps recorded as loaded into the table, and resumes from the snapshot of
        the last logged step when that step is not yet published. At most two snapshots exist
        at a time; each is dropped once its successor is logged.
        """
        finished = self.loaded_batches(name)
        stepped = self._batch_ids(name, STEPPED)
        done = [i for i, (batch_id, _) in enumerate(steps) if batch_id in finished or batch_id in stepped]
        start = done[-1] + 1 if done else 0
        last = steps[start - 1][0] if start else None
        snapshot_left = last is not None and self.spark.catalog.tableExists(self.step_name(name, last))
        if last is not None and last not in finished:
            if not snapshot_left:
                raise RuntimeError(f"step {last} of {name} is logged but its snapshot is gone")
            if start >= 2:
                self._drop_step(name, steps[start - 2][0])
            current, current_id = self.spark.table(self.step_name(name, last)), last
        else:
            if snapshot_left:
                self._drop_step(name, last)
            current, current_id = self.read(name), None
        for batch_id, derive in steps[start:]:
            snapshot = self.step_name(name, batch_id)
            self._write_whole(snapshot, self._aligned(name, derive(current)))
            self.record_load(name, batch_id, strategy, -1, state=STEPPED)
            self._drop_step(name, current_id)
            current, current_id = self.spark.table(snapshot), batch_id
        if current_id is not None:
            self.replace(name, current)
            self.record_load(name, current_id, strategy, -1)
            self._drop_step(name, current_id)
        return self.read(name)

    def apply_changes_in_steps(self, name: str, keys: list[str], changes: DataFrame, step: str, steps: list,
                               strategy: str, audit: AuditColumns | None = None) -> DataFrame:
        """Apply ``changes`` to a versioned table in steps, each on the last result, touching changed keys only.

        ``steps`` are ordered ``(batch_id, value, derive)`` triples. ``derive`` maps current versions and the
        changes whose column ``step`` has that value to the next state of these versions; it must pass versions
        of other keys on as they are. ``changes`` name their ``keys`` as the table does.

        Which step changes a key next is known beforehand. Every version is written with that step, which later
        reads just the versions that wait for it; closed ones wait for none. So each step's result is stored
        before the next one starts, and all steps together write about as much as there are changes. At the
        end the table is replaced once. A rerun first publishes what the steps of a dead run completed, then
        goes on after them.
        """
        state, flag = self.step_name(name, "changes"), (audit or AuditColumns()).flag
        if self.spark.catalog.tableExists(state):
            self._publish_steps(name, state, strategy)
        finished = self.loaded_batches(name)
        logged = finished | self._batch_ids(name, STEPPED)
        start = max((i + 1 for i, (batch_id, *_) in enumerate(steps) if batch_id in logged), default=0)
        if start and steps[start - 1][0] not in finished:
            raise RuntimeError(f"step {steps[start - 1][0]} of {name} is logged but its result is gone")
        if start == len(steps):
            return self.read(name)

        types = self.schema(name)
        key_cols = [F.col(f"`{k}`").cast(types[k].dataType).alias(f"__on{i}") for i, k in enumerate(keys)]
        visits = changes.where(F.col(step) >= F.lit(steps[start][1])).groupBy(*key_cols).agg(F.sort_array(F.collect_set(step)).alias("__all"))
        pairs = F.transform("__all", lambda at, i: F.struct(F.get("__all", i - 1).alias("__after"), at.alias(DUE)))
        visits = split_copy(visits.withColumn("__visit", F.explode(pairs)).select(*visits.columns[:-1], "__visit.*"), "__after")
        is_current = F.col(f"`{flag}`").eqNullSafe(CURRENT_FLAG)

        def waiting(versions: DataFrame, after, following) -> DataFrame:
            # Equality lets the join use the order that merges leave. Versions without a key see every step.
            same = [F.col(f"`{k}`") == F.col(f"__on{i}") for i, k in enumerate(keys)]
            keyless = F.greatest(F.lit(False), *[F.col(f"`{k}`").isNull() for k in keys])
            found = versions.join(visits.where(F.col("__after").eqNullSafe(F.lit(after))).drop("__after"), same, "left")
            due = F.when(is_current, F.when(keyless, F.lit(following)).otherwise(F.col(DUE))).cast(changes.schema[step].dataType)
            return found.select(*[F.col(f"`{c}`") for c in types.names], due.alias(DUE))

        table = self.read(name)
        closed = table.where(~is_current).withColumn(DUE, F.lit(None).cast(changes.schema[step].dataType))
        first = closed.unionByName(waiting(table.where(is_current), None, steps[start][1]))
        written: list[str] = []

        def write(versions: DataFrame, number: int) -> None:
            attempt = f"{number}_{uuid.uuid4().hex}"
            versions.withColumns({WRITTEN_BY: F.lit(attempt), SETTLED: F.col(DUE).isNull()}).write.insertInto(state)
            written.append(attempt)

        # Created empty: what a dead run wrote into it goes with the table.
        self.ensure_database("staging")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in first.schema.fields)
        self.spark.sql(f"CREATE TABLE {state} ({columns}, {WRITTEN_BY} string, {SETTLED} boolean) USING parquet "
                       f"PARTITIONED BY ({WRITTEN_BY}, {SETTLED})")
        write(first, start)
        for n, (batch_id, value, derive) in enumerate(steps[start:], start + 1):
            following = steps[n][1] if n < len(steps) else None
            versions = self.spark.table(state).where(~F.col(SETTLED) & F.col(WRITTEN_BY).isin(written) & (F.col(DUE) == F.lit(value)))
            merged = derive(versions.where(is_current).select(*types.names), changes.where(F.col(step) == F.lit(value)).drop(step))
            write(waiting(self._aligned(name, merged), value, following), n)
            self.spark.sql(f"ALTER TABLE {state} SET TBLPROPERTIES ('last' = '{batch_id}', 'value' = '{value}', 'written' = '{','.join(written)}')")
            self.record_load(name, batch_id, strategy, -1, state=STEPPED)
        self._publish_steps(name, state, strategy)
        return self.read(name)

    def _publish_steps(self, name: str, state: str, strategy: str) -> None:
        """Replace the table by what the completed steps in ``state`` made of it, log the last one and drop ``state``."""
        notes = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {state}").collect()}
        if "last" in notes and notes["last"] not in self.loaded_batches(name):
            rows = self.spark.table(state).where(F.col(WRITTEN_BY).isin(notes["written"].split(",")))
            self.replace(name, rows.where(F.col(SETTLED) | (F.col(DUE) > F.lit(notes["value"]).cast(rows.schema[DUE].dataType))))
            self.record_load(name, notes["last"], strategy, -1)
        self.spark.sql(f"DROP TABLE IF EXISTS {state}")

    # ----------------------------------------------------------------- load log
    def _log_name(self) -> str:
        return f"meta.{LOG_TABLE}"

    def record_load(self, target: str, batch_id: str, strategy: str, rows_out: int,
                    state: str = FINISHED) -> None:
        """Durably note that ``target`` holds batch ``batch_id`` (or, ``staged``, is about to)."""
        if not self.exists(self._log_name()):
            self.create(self._log_name(), LOG_SCHEMA)
        row = [(target, str(batch_id), strategy, int(rows_out), datetime.now(timezone.utc), state)]
        self.append(self._log_name(), self.spark.createDataFrame(row, LOG_SCHEMA))

    def _log_rows(self, target: str, state: str = FINISHED) -> DataFrame | None:
        if not self.exists(self._log_name()):
            return None
        return self.read(self._log_name()).filter((F.col("target") == target) & (F.col("state") == state))

    def _batch_ids(self, target: str, state: str) -> set[str]:
        log = self._log_rows(target, state)
        return set() if log is None else {r[0] for r in log.select("batch_id").distinct().collect()}

    def loaded_batches(self, target: str) -> set[str]:
        """Batch ids recorded as loaded into ``target`` (one row per finished load)."""
        return self._batch_ids(target, FINISHED)

    def loaded(self, target: str, batch_id: str) -> bool:
        log = self._log_rows(target)
        return log is not None and not log.filter(F.col("batch_id") == str(batch_id)).isEmpty()

    def append_once(self, name: str, df: DataFrame, batch_id: str, strategy: str = "Append") -> int:
        """Append ``df`` to a table exactly once per ``batch_id``, across crashes and reruns; returns its number of rows.

        The rows are staged durably and the table's row count before the append is logged;
        then the rows are appended, the load is logged as finished and the staged copy dropped.
        A rerun that finds the staged copy compares the table's count with the logged one to
        tell whether the append already happened. One writer per table is assumed.
        """
        if self.loaded(name, batch_id):
            return self.read(name).count()
        staged = self.staged_name(name, batch_id)
        if not self.has_staged(name, batch_id):
            self._write_whole(staged, self._aligned(name, df))
        if str(batch_id) not in self._batch_ids(name, STAGED):
            # Nothing is appended before this row is logged, also if a run died in between.
            self.record_load(name, batch_id, strategy, self.read(name).count(), state=STAGED)
        marks = self._log_rows(name, STAGED).filter(F.col("batch_id") == str(batch_id))
        before = marks.agg(F.max("rows_out")).first()[0]
        rows = self.spark.table(staged)
        added, now = rows.count(), self.read(name).count()
        if now == before:
            self.append(name, rows)
        elif now != before + added:
            raise RuntimeError(f"{name} holds {now} rows; expected {before} or {before + added} for batch {batch_id}")
        self.record_load(name, batch_id, strategy, before + added)
        self.spark.sql(f"DROP TABLE IF EXISTS {staged}")
        return before + added

    def holds_batch(self, target: str, batch_column: str, batch_id: str) -> bool:
        """Whether the table has a version written by ``batch_id``."""
        if not self.exists(target):
            return False
        table = self.read(target)
        if batch_column.lower() not in {c.lower() for c in table.columns}:
            return False
        return not table.filter(F.col(f"`{batch_column}`") == str(batch_id)).isEmpty()


def fresh_namespace(prefix: str = "run") -> str:
    """A namespace prefix no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}_"
