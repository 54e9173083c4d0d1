"""Money totals with amounts beyond what a decimal holds, and very small ones."""

from tidemark.functions.money import exact_sum, money_total, rounded_money, sum_of_totals


def test_no_finite_amount_is_left_out(spark):
    rows = [("a", 1e33), ("a", 5.0), ("b", 0.1), ("b", 0.2), ("b", None), ("b", float("nan")), ("c", 0.0000004), *[("d", 1e-7)] * 50_000, ("e", None)]
    frame = spark.createDataFrame(rows, "k string, amount double")
    want = {"a": 1e33, "b": 0.3, "c": 0.0, "d": 0.01, "e": None}
    assert {r["k"]: r["v"] for r in frame.groupBy("k").agg(money_total("amount").alias("v")).collect()} == want
    parts = frame.groupBy("k").agg(exact_sum("amount").alias("total"))
    assert parts.agg(rounded_money(sum_of_totals("total")).alias("v")).first()["v"] == 1e33
