import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, with columns whose names the operators use themselves."""

    def make(texts, ids=None):
        rows = list(zip(ids or range(len(texts)), texts))
        df = spark.createDataFrame(rows, "doc_id bigint, text string")
        odd_names = ["doc", "size", "source", "rate", "bucket", "words", "lines", "piece", "a b"]
        return df.select("*", *[F.lit(name).alias(name) for name in odd_names])

    return make
