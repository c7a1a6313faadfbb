"""Removing a key from JSON text; the objects are made up for the test."""

import json
from decimal import Decimal

import pytest

from chatkeep.functions import jsonprops

LONG = "123456789012345678901234567890123456789012345"
OBJECTS = [
    '{"gone":1}',
    '{"gone":null,"a":%s,"b":1.0,"c":-0.50,"d":1,"e":true,"f":null}' % LONG,
    '{"s":"1","t":"true","u":"null","v":"","w":"{}","gone":{"s":2}}',
    '{"n":{"gone":1,"x":[1.0,"q\\"z",%s,{"y":null}]},"gone":[1]}' % LONG,
    '{"gone":1,"a\\"b\\\\":2,"":3,"é😀":"tab\\t, line\\n, \\u0041\\ud83d\\ude00 / \\\\"}',
    '{"a":1,"gone":1,"b":1,"a":"last"}',
    '{"a":"first","gone":1,"a":2.0,"gone":2}',
    ' { "gone" : 1 , "a" : [ ] } ',
]


def exact(text):
    return json.loads(text, parse_float=Decimal)


@pytest.fixture()
def removed(spark):
    jsonprops.enable_last_key_wins(spark)
    return lambda texts: [r[0] for r in spark.createDataFrame([(t,) for t in texts], "p string").coalesce(1).select(jsonprops.without_key("p", "gone")).collect()]


def test_other_members_stay_exact(removed):
    for text, out in zip(OBJECTS, removed(OBJECTS)):
        typed = lambda members: {k: (type(v), v) for k, v in members.items() if k != "gone"}
        assert typed(exact(out)) == typed(exact(text))
        assert "gone" not in exact(out)


def test_no_object(removed):
    assert removed([None, "", "[1]", "1", "{", "null"]) == [None] * 6
