"""Batch queries over more than one of the shop's topics at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import metrics
from tidemark.plans.clickstream import silver_events
from tidemark.plans.orders import order_routing_valid
from tidemark.plans.payments import payment_silver


def daily_business_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of clickstream, order and payment figures per UTC day."""
    return metrics.daily_business_kpis(silver_events(spark, tables_dir), order_routing_valid(spark, tables_dir),
                                       payment_silver(spark, tables_dir))
