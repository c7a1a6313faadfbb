"""Global ranks over enough rows for several sorted partitions."""
from pyspark.sql import functions as F

from chatkeep.functions import jsonprops


def test_escaped_keys_pass_the_cheap_test(spark):
    # the texts are made up for the test
    df = spark.createDataFrame([(r'{"from_webhook":"true"}',), ('{"from_webhook":"true"}',), ('{"a":1}',)], "props string")
    assert [r[0] for r in df.select(jsonprops.may_have(F.col("props"), "from_webhook")).collect()] == [True, True, False]
