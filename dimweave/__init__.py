"""dimweave: loading warehouse tables and maintaining slowly changing dimensions on Spark.

The library converts incoming batches to a target's types, detects new and changed rows and
applies a load strategy (Type 1 upsert, Type 2 history, transactional Type 2, append,
truncate-and-load, and Types 3 to 6), using Spark's own DataFrame operations.
"""

from dimweave.context import OPEN_END, AuditColumns, LoadContext, utc

__all__ = ["OPEN_END", "AuditColumns", "LoadContext", "utc"]
