from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from isotherm.llm.repeats import skew_join, replicate_rows

# Key 0 is a hot key with a third of the rows; every other key appears once or twice.
KEYS = Counter(0 if i % 3 == 0 else i // 2 + 1 for i in range(6000))


@pytest.fixture
def lopsided(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    return spark.range(6000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id div 2 + 1) AS key"
    )


def count_by_key(df):
    return df.groupBy("key").agg(count("*").alias("rows"))


def assert_complete_and_balanced(df):
    keys, partition_ids = zip(*df.select("key", spark_partition_id()).collect())
    assert Counter(keys) == KEYS
    assert max(Counter(partition_ids).values()) < 0.15 * len(partition_ids)


def test_skew_join_distributes_hot_key_across_partitions(lopsided):
    assert_complete_and_balanced(skew_join(lopsided, count_by_key(lopsided), "key"))


def test_replicate_rows_distributes_large_counts_across_partitions(lopsided):
    assert_complete_and_balanced(replicate_rows(count_by_key(lopsided), piece_rows=30))
