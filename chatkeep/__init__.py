"""chatkeep: reports, badges, upkeep and storage reconciliation for team-chat
snapshots, as Spark DataFrame jobs."""

__version__ = "0.1.0"
