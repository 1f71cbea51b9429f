"""Table operators of dimension loading: versions, change detection, load strategies, reports."""

from dimweave.operators.balances import period_balances, values_at
from dimweave.operators.changes import (
    changed_rows,
    distinct_rows,
    duplicate_keys,
    matched_rows,
    unchanged_rows,
    untouched_rows,
)
from dimweave.operators.erase import erase_absent
from dimweave.operators.hybrid import scd3, scd4, scd5, scd6
from dimweave.operators.known import history_as_known
from dimweave.operators.scd import scd1, scd2, scd2_transactional
from dimweave.operators.snapshots import history_from_snapshots
from dimweave.operators.splice import splice_changes
from dimweave.operators.undo import undo_batch
from dimweave.operators.versions import (
    business_columns,
    combine,
    current_rows,
    expire_versions,
    history_rows,
    open_versions,
    sequence_versions,
)

__all__ = [
    "changed_rows", "distinct_rows", "duplicate_keys", "matched_rows", "unchanged_rows", "untouched_rows",
    "scd1", "scd2", "scd2_transactional", "scd3", "scd4", "scd5", "scd6",
    "business_columns", "combine", "current_rows", "expire_versions", "history_rows", "open_versions",
    "sequence_versions", "history_as_known", "history_from_snapshots", "splice_changes", "undo_batch",
    "erase_absent", "period_balances", "values_at",
]
