import pytest
from pyspark.sql.functions import col, xxhash64

from countywatch.llm.corpus import draw


@pytest.mark.parametrize(
    "total, distinct, count",
    [
        (100_000, 100, 1000),
        (100_000, 1000, 100),
        (1000, 1, 5),
        (1000, 1000, 100),
        (0, 1, 5),
    ],
)
def test_sample_size_is_unaffected_by_duplicate_rows(spark, total, distinct, count):
    df = spark.range(total).select((col("id") % distinct).alias("value"))
    expected = df.distinct().orderBy(xxhash64("value")).take(count)
    assert len(expected) == min(total, distinct, count)
    assert draw(df, count).collect() == expected
