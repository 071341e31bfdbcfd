"""Spend jobs over the ``purchases`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import spend as ops
from skein.runtime import table

CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total
FROM purchases GROUP BY customer_id
"""
CUSTOMERS_BY_SPEND_SQL = CUSTOMER_SPEND_SQL.strip() + "\nORDER BY total NULLS FIRST, customer_id\n"


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_spend(table(spark, tables_dir, "purchases"))


def customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customers_by_spend(table(spark, tables_dir, "purchases"))
