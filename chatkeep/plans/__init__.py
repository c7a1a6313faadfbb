"""The jobs: activity and channel reports, badges, upkeep, file reconciliation."""
