"""Listing a file store."""

import os

import pytest

from chatkeep.plans.files import file_reconciliation
from chatkeep.sources.inventory import list_storage


@pytest.fixture()
def root(tmp_path):
    for name, text in {"users/u1/profile.png": "x", "data/2024/a b.txt": "some text", "top.txt": "", "data/.hidden": "", "_x/é漢.png": "é"}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    (tmp_path / "data/2024/empty/deep").mkdir(parents=True)
    os.symlink(tmp_path, tmp_path / "data/loop")
    return tmp_path


def test_everything_is_listed(spark, root):
    found = list_storage(spark, str(root)).collect()
    files = {r.path: r.size for r in found if not r.is_dir}
    assert files == {"users/u1/profile.png": 1, "data/2024/a b.txt": 9, "top.txt": 0, "data/.hidden": 0, "_x/é漢.png": 2}
    folders = ["_x", "data", "data/2024", "data/2024/empty", "data/2024/empty/deep", "data/loop", "users", "users/u1"]
    assert sorted(r.path for r in found if r.is_dir) == folders
    for r in found:
        assert r.modtime == os.stat(root / r.path).st_mtime_ns // 1_000_000
    assert len(found) == len(files) + len(folders)
    assert sorted(list_storage(spark, f"file://{root}/").collect()) == sorted(found)


def test_empty_and_missing_stores(spark, tmp_path):
    assert list_storage(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="no-such-folder"):
        list_storage(spark, str(tmp_path / "no-such-folder"))


def test_reconciliation_takes_a_listing(spark, root):
    referenced = spark.createDataFrame([("users/u1/profile.png",)], "path string")
    found = file_reconciliation(list_storage(spark, str(root)), referenced).collect()
    assert {r.path for r in found if r.kind == "file"} == {"data/2024/a b.txt", "top.txt", "data/.hidden", "_x/é漢.png"}
    assert {r.path for r in found if r.kind == "dir"} == {"_x", "data", "data/2024", "data/2024/empty", "data/2024/empty/deep", "data/loop"}
