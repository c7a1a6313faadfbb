"""Helpers shared by the operators."""

from chatkeep.llm.tables import held_by_worker


def test_a_worker_holds_one_work_at_a_time():
    cache = held_by_worker("a")
    cache["x"] = 1
    assert held_by_worker("a") is cache
    assert held_by_worker("b", list) == []
    assert held_by_worker("a") == {}
