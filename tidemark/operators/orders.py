"""Order transforms: text payload parse, conversions, legacy filters and routing rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.convert import finite, strict_double, strict_int
from tidemark.functions.payload import with_payload
from tidemark.functions.rules import Rule, all_pass, failed_rules
from tidemark.schemas import ORDER_FIELDS, ORDER_PAYLOAD, ORDER_PAYLOAD_WITH_CHANNEL

# Regions accepted by validation, compared exactly.
REGIONS = ["US", "UK", "IN", "AU", "CA"]
# The legacy product pattern ^P\d{3}$ also accepts one trailing line feed.
LEGACY_PRODUCT = r"^P[0-9]{3}\n?\z"
# Routing accepts P and exactly three ASCII digits, nothing after.
PRODUCT_FORMAT = r"^P[0-9]{3}\z"


def parse_orders(df: DataFrame, text: str = "value", channel: bool = False) -> DataFrame:
    """Add the six order fields, each as text exactly as sent (numbers as their literal text).

    With ``channel``, the sales channel that newer payloads carry is added too."""
    return with_payload(df, text, ORDER_PAYLOAD_WITH_CHANNEL if channel else ORDER_PAYLOAD)


def coerce_orders(df: DataFrame, in_place: bool = True) -> DataFrame:
    """Conversions that never fail: ids and quantity to int, amount to double.

    ``in_place=True`` replaces the fields and renames ``cust_id`` to ``customer_id``;
    ``in_place=False`` adds ``amount_num`` and ``quantity_num`` and keeps the texts.
    """
    if in_place:
        return df.withColumns(
            {
                "order_id": strict_int("order_id"),
                "cust_id": strict_int("cust_id"),
                "quantity": strict_int("quantity"),
                "amount": strict_double("amount"),
            }
        ).withColumnRenamed("cust_id", "customer_id")
    return df.withColumns({"amount_num": strict_double("amount"), "quantity_num": strict_int("quantity")})


def legacy_valid_condition() -> Column:
    """The legacy valid-order filter over converted ``amount`` / ``quantity`` and raw texts.

    Expects the text fields plus ``amount_num`` and ``quantity_num``. NaN passes ``> 0``.
    """
    present = [F.col(c).isNotNull() for c in ORDER_FIELDS]
    cond = present[0]
    for p in present[1:]:
        cond = cond & p
    return (
        cond
        & (F.col("product_id") != "")
        & (F.col("amount_num") > 0)
        & (F.col("quantity_num") > 0)
        & F.col("product_id").rlike(LEGACY_PRODUCT)
        & F.col("region").isin(REGIONS)
    )


def suspect_condition() -> Column:
    """The legacy suspect-order filter: any one broken rule qualifies (a NULL region
    alone or a NaN amount does not)."""
    def t(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    product = F.col("product_id")
    return (
        product.isNull()
        | t(product == "")
        | t(~product.rlike(LEGACY_PRODUCT))
        | t(~F.col("region").isin(REGIONS))
        | F.col("amount_num").isNull()
        | t(F.col("amount_num") <= 0)
        | F.col("quantity_num").isNull()
        | t(F.col("quantity_num") <= 0)
        | F.col("order_id").isNull()
    )


def legacy_valid_orders(parsed: DataFrame) -> DataFrame:
    """Parsed orders passing the legacy filter, converted, ``cust_id`` -> ``customer_id``."""
    with_nums = coerce_orders(parsed, in_place=False)
    kept = with_nums.filter(legacy_valid_condition())
    return coerce_orders(kept.drop("amount_num", "quantity_num"), in_place=True)


def suspect_orders(parsed: DataFrame) -> DataFrame:
    """Parsed orders breaking at least one legacy rule, with ``amount_num``/``quantity_num``."""
    return coerce_orders(parsed, in_place=False).filter(suspect_condition())


def order_rules(known: str = "product_known") -> list[Rule]:
    """Routing rules, in reporting order. ``known`` marks a product found in the master."""
    amount = strict_double("amount")
    return [
        Rule("order_id_int", strict_int("order_id").isNotNull()),
        Rule("cust_id_int", strict_int("cust_id").isNotNull()),
        Rule("region_allowed", F.col("region").isin(REGIONS)),
        Rule("product_format", F.col("product_id").rlike(PRODUCT_FORMAT)),
        Rule("product_known", F.col(known)),
        Rule("quantity_positive", strict_int("quantity") > 0),
        Rule("amount_positive", finite(amount) & (amount > 0)),
    ]


def validate_orders(df: DataFrame, known: str = "product_known") -> DataFrame:
    """Add ``failed_rules`` and ``is_valid`` from the routing rules."""
    rules = order_rules(known)
    return df.withColumns({"failed_rules": failed_rules(rules), "is_valid": all_pass(rules)})
