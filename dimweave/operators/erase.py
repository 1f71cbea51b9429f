"""Erasing values of members who have left, without losing their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.context import LoadContext
from dimweave.functions.compare import resolve
from dimweave.functions.fingerprint import fingerprint_of
from dimweave.operators.versions import business_schema


def erase_absent(history: DataFrame, present: DataFrame, keys: list[str], columns: list[str], ctx: LoadContext) -> DataFrame:
    """``history`` with ``columns`` set to NULL in all versions of members whose keys are not in ``present``.

    Erased rows get the fingerprint of what is left, as the old one would confirm a guess, and the load's update
    time. Everything else stays, so rows can still be counted by the columns that are kept.
    """
    a, keys = ctx.audit, resolve(history, keys)
    named = [F.col(f"`{c}`").alias(f"__on{i}") for i, c in enumerate(resolve(present, keys))]
    here = present.select(*named).distinct().withColumn("__here", F.lit(True))
    same = [F.col(f"`{k}`").eqNullSafe(F.col(f"__on{i}")) for i, k in enumerate(keys)]
    gone = F.col("__here").isNull()
    erased = history.join(here, same, "left").withColumns({c: F.when(~gone, F.col(f"`{c}`")) for c in resolve(history, columns)})
    return erased.withColumns({
        a.fingerprint: F.when(gone, fingerprint_of(business_schema(history, a).fields)).otherwise(F.col(f"`{a.fingerprint}`")),
        a.updated: F.when(gone, ctx.as_of_lit()).otherwise(F.col(f"`{a.updated}`")),
    }).select(*[F.col(f"`{c}`") for c in history.columns])
