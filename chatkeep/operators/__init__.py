"""Reusable table operators: row edits, NOT IN references, global positions."""

from chatkeep.operators.dangling import sweep_orphans, with_dangling, with_member
from chatkeep.operators.rows import delete_where, differs, truth, update_from, update_where

__all__ = [
    "delete_where",
    "differs",
    "sweep_orphans",
    "truth",
    "update_from",
    "update_where",
    "with_dangling",
    "with_member",
]
