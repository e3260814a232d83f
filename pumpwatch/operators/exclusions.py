"""The exclusion list: numbers fraud screening must skip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalise_listed_number(text):
    """Trim, drop one leading '+', national '0' + 10 digits -> '98' + 10 digits; digits only."""
    t = F.regexp_replace(F.trim(text), r"^\+", "")
    national = t.rlike(r"^0[0-9]{10}$")
    t = F.when(national, F.concat(F.lit("98"), F.substring(t, 2, 10))).otherwise(t)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def exclusion_numbers(listed: DataFrame) -> DataFrame:
    """Distinct normalised numbers, with the number of list rows and first non-null added_at."""
    return (listed.select(normalise_listed_number(F.col("number")).alias("number"), "added_at")
            .where(F.col("number").isNotNull())
            .groupBy("number")
            .agg(F.count(F.lit(1)).alias("n_entries"), F.min("added_at").alias("first_added")))


def exclude_callers(features: DataFrame, numbers: DataFrame) -> DataFrame:
    """Feature rows whose caller is not listed (anti join; the planner sizes the list)."""
    listed = numbers.select(F.col("number").alias("OP_ANI"))
    return features.join(listed, "OP_ANI", "left_anti")


# ---------------------------------------------------------------- reference SQL (DuckDB)
EXCLUSION_NUMBERS_SQL = """
WITH t AS (SELECT regexp_replace(trim(number), '^\\+', '') AS n, added_at FROM exclusion_list),
u AS (SELECT CASE WHEN regexp_full_match(n, '0[0-9]{10}') THEN '98' || substr(n, 2) ELSE n END AS n, added_at FROM t)
SELECT TRY_CAST(n AS BIGINT) AS number, count(*) AS n_entries, min(added_at) AS first_added
FROM u WHERE regexp_full_match(n, '[0-9]+') AND TRY_CAST(n AS BIGINT) IS NOT NULL
GROUP BY 1
"""
