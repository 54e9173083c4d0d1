"""Gold aggregates over silver rows.

Every aggregate is a ``groupBy`` with partial (map-side) aggregation, so skewed groups (one
load-test user, one best-selling product) are combined before the shuffle. Money totals are
exact decimal sums rounded half-up to cents. All functions work on batch DataFrames; the
snapshot ones also run as complete-mode streaming aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.money import exact_sum, money_total, rounded_money, sum_of_totals


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


# ---- clickstream -----------------------------------------------------------------------

def daily_revenue(silver: DataFrame) -> DataFrame:
    """Purchases per UTC day: row count and revenue. Days without purchases are absent."""
    return (
        silver.where(_is("purchase"))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("orders"), money_total("amount").alias("revenue"))
    )


def product_metrics(silver: DataFrame) -> DataFrame:
    """Per product: events by type and revenue over all event types (not purchases only)."""
    return silver.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        _count_if(_is("view")).alias("views"),
        _count_if(_is("add_to_cart")).alias("carts"),
        _count_if(_is("purchase")).alias("purchases"),
        money_total("amount").alias("revenue"),
    )


def user_metrics(silver: DataFrame, log_registers: int = 12) -> DataFrame:
    """Per user: events, estimated distinct sessions (HyperLogLog) and spend over all types.

    The estimate keeps a bounded sketch per user, so it also runs as a streaming aggregate where exact
    distinct counts are not available. The sketch of a user with few sessions is a short list of them (under
    100 bytes of state for up to 7); it grows to 2^12 registers, with a relative error of about 0.016.
    """
    return silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", log_registers)).alias("total_sessions"),
        money_total("amount").alias("total_spend"),
    )


def user_sessions_exact(silver: DataFrame) -> DataFrame:
    """Per user: events, exact distinct non-NULL sessions and spend.

    Two-level aggregation: first per (user, session), then per user, so a user with many
    sessions never holds a set of session ids in memory.
    """
    per_session = silver.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"), exact_sum("amount").alias("spend")
    )
    return per_session.groupBy("user_id").agg(
        F.sum("events").alias("total_events"),
        F.count("session_id").alias("total_sessions"),
        rounded_money(sum_of_totals("spend")).alias("total_spend"),
    )


def purchase_revenue_by_product(silver: DataFrame) -> DataFrame:
    return (
        silver.where(_is("purchase"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("purchases"), money_total("amount").alias("revenue"))
    )


def user_purchase_spend(silver: DataFrame) -> DataFrame:
    return (
        silver.where(_is("purchase"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            money_total("amount").alias("spend"),
            F.min("event_time").alias("first_purchase"),
            F.max("event_time").alias("last_purchase"),
        )
    )


def product_conversion_funnel(silver: DataFrame) -> DataFrame:
    """Distinct viewers, carters and buyers per product, with conversion ratios.

    Deduplicates (product, user) first, carrying one flag per step, then counts per product.
    """
    per_user = (
        silver.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "user_id")
        .agg(
            F.max(_is("view").cast("int")).alias("v"),
            F.max(_is("add_to_cart").cast("int")).alias("c"),
            F.max(_is("purchase").cast("int")).alias("p"),
        )
    )
    funnel = per_user.groupBy("product_id").agg(
        F.sum("v").cast("long").alias("viewers"),
        F.sum("c").cast("long").alias("carters"),
        F.sum("p").cast("long").alias("buyers"),
    )
    return funnel.withColumns(
        {
            "view_to_cart": F.when(F.col("viewers") > 0, F.col("carters") / F.col("viewers")),
            "cart_to_purchase": F.when(F.col("carters") > 0, F.col("buyers") / F.col("carters")),
        }
    )


def daily_top_products(silver: DataFrame, top: int = 10) -> DataFrame:
    """Top products by purchase revenue per day; ties by product id (byte order).

    The window ranks already-aggregated (day, product) rows, so each window partition holds
    at most one row per product of that day.
    """
    per_product = (
        silver.where(_is("purchase") & F.col("product_id").isNotNull())
        .groupBy("event_date", "product_id")
        .agg(exact_sum("amount").alias("total"), F.count(F.lit(1)).alias("purchases"))
    )
    w = Window.partitionBy("event_date").orderBy(rounded_money("total").desc(), F.col("total.exact").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "event_date", "rank", "product_id", rounded_money("total").alias("revenue"), "purchases"
    )


def daily_active_users(silver: DataFrame) -> DataFrame:
    return silver.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(_is("purchase"), F.col("user_id"))).alias("buyers"),
    )


def daily_active_users_approx(silver: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    return silver.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", relative_sd).alias("active_users_est"),
    )


def session_summary(silver: DataFrame) -> DataFrame:
    purchase_amount = money_total(F.when(_is("purchase"), F.col("amount")))
    return (
        silver.where(F.col("session_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            _count_if(_is("add_to_cart")).alias("carts"),
            _count_if(_is("purchase")).alias("purchases"),
            F.coalesce(purchase_amount, F.lit(0.0)).alias("purchase_amount"),
        )
        .withColumn("duration_seconds", _seconds_between(F.col("first_event"), F.col("last_event")))
        .select(
            "user_id", "session_id", "events", "first_event", "last_event", "duration_seconds",
            "carts", "purchases", "purchase_amount",
        )
    )


def top_users_by_events(silver: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` users by silver rows, ties by user id, with their share of all rows.

    The share's denominator is summed from the per-user counts (the same shuffle is reused),
    and the top list is taken with a bounded ordered limit.
    """
    per_user = silver.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    leaders = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(top)
    # A single-row total, attached to at most ``top`` rows.
    total = per_user.agg(F.sum("events").alias("_total")).withColumn("_one", F.lit(1))
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    ranked = (
        leaders.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .withColumn("rank", F.row_number().over(w))
    )
    return ranked.select(
        "rank", "user_id", "events", (F.col("events") / F.col("_total")).alias("share")
    )


def hourly_event_counts(silver: DataFrame) -> DataFrame:
    """Tumbling one-hour event-time windows per event type (batch or streaming)."""
    grouped = silver.groupBy(F.window("event_time", "1 hour"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), money_total("amount").alias("amount")
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "event_type",
        "events",
        "amount",
    )


# ---- orders ------------------------------------------------------------------------------

def region_order_revenue(valid_orders: DataFrame) -> DataFrame:
    return (
        valid_orders.withColumn("order_date", F.to_date("timestamp"))
        .groupBy("region", "order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("long").alias("units"),
            money_total("amount").alias("revenue"),
        )
    )


def customer_order_summary(valid_orders: DataFrame) -> DataFrame:
    return valid_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        money_total("amount").alias("revenue"),
        F.min("timestamp").alias("first_order"),
        F.max("timestamp").alias("last_order"),
        F.count_distinct("region").alias("regions"),
    )


def latest_category(master: DataFrame) -> DataFrame:
    """Per master product: the category of its most recently updated row; a row that was never
    updated counts only if there is no other."""
    return master.groupBy("product_id").agg(F.max_by("category", F.struct("updated_at")).alias("category"))


def product_order_volume(valid_orders: DataFrame, categories: DataFrame) -> DataFrame:
    volume = valid_orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        money_total("amount").alias("revenue"),
    )
    return volume.join(categories, "product_id", "left").select(
        "product_id", "category", "orders", "units", "revenue"
    )


def amount_quantiles(df: DataFrame, group: str, value: str, count_name: str,
                     quantiles=(0.5, 0.9, 0.99), names=("p50", "p90", "p99"),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch, rank error about n/accuracy)."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    grouped = df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return grouped.select(group, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# ---- payments ----------------------------------------------------------------------------

def payment_method_summary(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_date", "payment_method", "payment_status").agg(
        F.count(F.lit(1)).alias("payments"), money_total("amount").alias("amount")
    )


def user_payment_totals(payments: DataFrame) -> DataFrame:
    success = F.col("payment_status") == "SUCCESS"
    totals = payments.groupBy("user_id").agg(
        _count_if(success).alias("succeeded"),
        _count_if(F.col("payment_status") == "FAILED").alias("failed"),
        money_total(F.when(success, F.col("amount"))).alias("_paid"),
    )
    return totals.select(
        "user_id",
        "succeeded",
        "failed",
        F.coalesce("_paid", F.lit(0.0)).alias("paid"),
        (F.col("failed") / (F.col("succeeded") + F.col("failed"))).alias("failure_rate"),
    )


def user_activity_with_payments(silver: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer join of per-user clickstream and payment totals (one row per user a side,
    so the join never multiplies rows)."""
    zero = F.lit(0.0)
    activity = silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        money_total(F.when(_is("purchase"), F.col("amount"))).alias("_bought"),
    )
    paid = payments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"),
        money_total(F.when(F.col("payment_status") == "SUCCESS", F.col("amount"))).alias("_paid"),
    )
    joined = activity.join(paid, "user_id", "full_outer")
    return joined.select(
        "user_id",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("_bought", zero).alias("purchase_amount"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("_paid", zero).alias("paid"),
    )


def daily_session_conversion(silver: DataFrame) -> DataFrame:
    """Per UTC day: user sessions seen, sessions with at least one purchase, and their ratio.

    A session is a (user, session id) pair with a non-NULL session id; a session that spans
    midnight counts on each day it has events. Sessions are collapsed first, so a long session
    never holds its events in one place.
    """
    per_session = (
        silver.where(F.col("session_id").isNotNull())
        .groupBy("event_date", "user_id", "session_id")
        .agg(F.max(_is("purchase").cast("int")).alias("bought"))
    )
    daily = per_session.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("bought").cast("long").alias("converting_sessions")
    )
    return daily.withColumn("conversion_rate", F.col("converting_sessions") / F.col("sessions"))


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Products that users put in their cart and did not buy afterwards.

    One row per user and product with cart rows later than all of the user's purchases of it; a purchase at
    the same instant counts as bought. ``amount`` is that of the latest such row, the largest on a tie.
    """
    rows = silver.where(F.col("product_id").isNotNull())
    bought = rows.where(_is("purchase")).groupBy("user_id", "product_id").agg(F.max("event_time").alias("_bought"))
    left = rows.where(_is("add_to_cart")).join(bought, ["user_id", "product_id"], "left").where(
        F.col("_bought").isNull() | (F.col("event_time") > F.col("_bought")))
    return left.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("adds"),
        F.min("event_time").alias("first_added"),
        F.max("event_time").alias("last_added"),
        F.max(F.struct("event_time", "amount"))["amount"].alias("amount"),
    )


def user_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Per day on which users first appeared and days since: the users who came back, and their share."""
    days = silver.select("user_id", "event_date").distinct()
    first = days.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))
    active = days.join(first, "user_id").groupBy("cohort_date", F.date_diff("event_date", "cohort_date").alias("days_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_date").select(
        "cohort_date", "days_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def daily_business_kpis(silver: DataFrame, valid_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Daily figures of clickstream, orders and payments side by side; 0 where an input has no rows.

    Each input is reduced to one row per day first, so the join neither multiplies nor mixes rows."""
    success = F.col("payment_status") == "SUCCESS"
    parts = [
        silver.groupBy(F.col("event_date").alias("kpi_date")).agg(
            F.count_distinct("user_id").alias("active_users"), _count_if(_is("purchase")).alias("purchases"),
            money_total(F.when(_is("purchase"), F.col("amount"))).alias("purchase_revenue")),
        valid_orders.groupBy(F.to_date("timestamp").alias("kpi_date")).agg(
            F.count(F.lit(1)).alias("orders"), money_total("amount").alias("order_revenue")),
        payments.groupBy(F.col("payment_date").alias("kpi_date")).agg(
            _count_if(success).alias("payments_succeeded"), _count_if(F.col("payment_status") == "FAILED").alias("payments_failed"),
            money_total(F.when(success, F.col("amount"))).alias("paid")),
    ]
    return parts[0].join(parts[1], "kpi_date", "full_outer").join(parts[2], "kpi_date", "full_outer").fillna(0)


def daily_revenue_restatement(purchases: DataFrame) -> DataFrame:
    """Per event date: purchases and revenue as known when the UTC day closed, as known now, and what was added since.

    Takes one row per purchase with ``event_date``, ``amount`` and its arrival ``timestamp``."""
    in_time = F.col("timestamp") < F.date_add("event_date", 1).cast("timestamp")

    def total(amount: Column) -> Column:
        return F.coalesce(money_total(amount), F.lit(0.0))

    return purchases.groupBy("event_date").agg(
        _count_if(in_time).alias("orders_at_close"),
        total(F.when(in_time, F.col("amount"))).alias("revenue_at_close"),
        F.count(F.lit(1)).alias("orders"),
        total(F.col("amount")).alias("revenue"),
        total(F.when(~in_time, F.col("amount"))).alias("revenue_added"),
    )


def channel_order_revenue(valid_orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per sales channel and UTC order date; orders without a channel form one group."""
    return (
        valid_orders.withColumn("order_date", F.to_date("timestamp"))
        .groupBy("channel", "order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("long").alias("units"),
            money_total("amount").alias("revenue"),
        )
    )
