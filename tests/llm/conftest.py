import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd(spark, data_dir):
    """Documents with nulls and repeated rows, and columns whose names the operators use themselves."""
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    extra = {name: F.lit(1) for name in ("doc", "text_key", "words", "n", "line", "kept", "spans")}
    return docs.withColumns(extra).cache()


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")
