"""The command line runs jobs and writes their outputs to new folders."""

import os
import tempfile

import pytest

from chatkeep.__main__ import main
from chatkeep.sources.publish import published_folder

from .conftest import data_dir


def test_cli_jobs(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    snap = data_dir("sf0.001")
    assert main(["channel_activity_totals", snap, "--output", f"{out}/totals"]) == 0
    assert spark.read.parquet(f"{out}/totals").count() == 1
    assert main(["nightly_maintenance", snap, "--output", f"{out}/clean", "--apply"]) == 0
    clean = published_folder(spark, f"{out}/clean")
    written = sorted(os.listdir(clean))
    assert written[:2] == ["channelmembers.parquet", "channels.parquet"]
    assert "maintenance_audit.parquet" in written and "removed_rows.parquet" in written
    assert spark.read.parquet(f"{clean}/maintenance_audit.parquet").count() > 20
    assert main(["reports", snap, "--output", f"{out}/reports", "--weekly"]) == 0
    assert main(["badges", snap, "--output", f"{out}/badges"]) == 0
    assert os.path.isdir(f"{out}/badges/leaderboard")
    with pytest.raises(SystemExit):
        main(["no_such_job", snap])
    with pytest.raises(SystemExit):
        main(["nightly_maintenance", snap, "--apply"])
