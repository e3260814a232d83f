import pytest


@pytest.fixture
def table(spark):
    """Make a DataFrame from rows and a schema; with ``wide``, add a column whose name may clash."""
    def make(rows, schema, wide=()):
        df = spark.createDataFrame(rows, schema)
        for name in wide:
            df = df.selectExpr("*", f"'x' AS `{name}`")
        return df
    return make
