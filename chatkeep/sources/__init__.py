"""Sources: snapshot tables and the storage inventory."""

from chatkeep.sources.inventory import list_storage, read_inventory
from chatkeep.sources.snapshot import Snapshot, conform, read_snapshot, read_table

__all__ = ["Snapshot", "conform", "list_storage", "read_inventory", "read_snapshot", "read_table"]
