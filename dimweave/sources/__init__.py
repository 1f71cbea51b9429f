"""Tables and folders that loads read from and write to."""

from dimweave.sources.warehouse import Warehouse, fresh_namespace, split_name, work_root

__all__ = ["Warehouse", "fresh_namespace", "split_name", "work_root"]
