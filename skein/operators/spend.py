"""Spend per customer, summed exactly in cents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_spend(purchases: DataFrame, amount: str = "amount") -> DataFrame:
    """Exact DECIMAL(18,2) total per customer; NULL amounts are ignored, refunds subtract.

    Each amount is rounded to cents before summing, so the total is independent of row
    order, unlike a floating-point sum."""
    cents = F.col(amount).cast("decimal(18,2)")
    return purchases.groupBy("customer_id").agg(F.sum(cents).cast("decimal(18,2)").alias("total"))


def customers_by_spend(purchases: DataFrame) -> DataFrame:
    """Customer totals ascending by total (NULL first), ties by customer id."""
    return customer_spend(purchases).orderBy(F.col("total").asc_nulls_first(), F.col("customer_id").asc())
