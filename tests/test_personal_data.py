"""The export of personal data, read back account by account."""

import pytest

from chatkeep.plans.personal_data import account_data, export_personal_data, owner_column
from chatkeep.session import prepare
from chatkeep.sources.publish import published_folder
from chatkeep.sources.snapshot import read_snapshot

from .conftest import data_dir
from .rows import post, snapshot


def as_rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("bucket_rows", [5_000_000, 300])
def test_every_row_is_filed_under_its_account(spark, tmp_path, monkeypatch, bucket_rows):
    prepare(spark)
    monkeypatch.setattr("chatkeep.plans.personal_data.BUCKET_ROWS", bucket_rows)
    s = read_snapshot(spark, data_dir("sf0.001"), ["users", "posts", "emoji", "teams"])
    contents = export_personal_data(s, str(tmp_path)).collect()
    busiest = max((r for r in contents if r["table"] == "posts"), key=lambda r: r["rows"]).userid
    found = account_data(spark, str(tmp_path), busiest)
    assert {r["table"] for r in contents if r.userid == busiest} == set(found) and "teams" not in found
    for name, df in found.items():
        assert as_rows(df) == as_rows(s[name].where(f"{owner_column(name, df)} = '{busiest}'"))


def test_a_second_run_replaces_the_export(spark, tmp_path):
    prepare(spark)
    users = [{"id": "u1", "username": "a"}, {"id": "u2"}]
    posts = [post("p1"), post("p1"), post("p2", deleteat=5), post("p3", userid="gone"), post("p4", userid=None), post("p5", userid="")]
    first = snapshot(spark, users=users, posts=posts)
    for _ in range(2):
        got = {tuple(r) for r in export_personal_data(first, str(tmp_path)).collect()}
        assert got == {("u1", "users", 1), ("u2", "users", 1), ("u1", "posts", 3)}
    assert account_data(spark, str(tmp_path), "u1")["posts"].count() == 3
    assert account_data(spark, str(tmp_path), "gone") == {}
    before = published_folder(spark, str(tmp_path))
    broken = first.replace(posts=first["posts"].selectExpr("*", "raise_error('stop') as more"))
    with pytest.raises(Exception, match="stop"):
        export_personal_data(broken, str(tmp_path))
    assert published_folder(spark, str(tmp_path)) == before
    assert export_personal_data(snapshot(spark, users=users[:1], posts=[]), str(tmp_path)).count() == 1
    assert account_data(spark, str(tmp_path), "u2") == {}
