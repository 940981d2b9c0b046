"""Instalments of construction contracts, corrected by a monthly cost index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def index_by_month(index: DataFrame) -> DataFrame:
    """``month`` (counted from year 0) and ``level`` from the first to the last month of ``index``; gaps take the month before."""
    following = F.lead("month").over(Window.orderBy("month"))  # one row a month: small whatever the contracts
    known = index.select(_month("period").alias("month"), F.col("value").alias("level"))
    held = known.withColumn("until", F.coalesce(following - 1, F.col("month")))
    return held.select("level", F.explode(F.sequence("month", "until")).alias("month"))


def corrected_contracts(contracts: DataFrame, instalments: DataFrame, index: DataFrame) -> DataFrame:
    """Per contract its instalments' nominal sum and the sum corrected from signing to due month.

    ``contracts`` has contract_id and signed_on, ``instalments`` contract_id,
    price and due_on, ``index`` period and value.  A month after the last known
    one takes the last.  Only instalments due after the signing month are
    corrected.  Those without a price, a date or an index they need are in
    neither sum but in ``n_open``.
    """
    levels = index_by_month(index)
    last = levels.agg(F.max("month")).scalar()
    at = lambda day: F.when(_month(day) > last, last).otherwise(_month(day))
    signed = contracts.select("contract_id", "signed_on", at("signed_on").alias("month")).join(levels, "month", "left").select(
        "contract_id", "signed_on", F.col("level").alias("signed_level"))
    due = instalments.select("contract_id", "price", "due_on", at("due_on").alias("month")).join(levels, "month", "left").select(
        "contract_id", "price", "due_on", F.col("level").alias("due_level"), F.lit(1).alias("is_instalment"))
    factor = F.when(_month("due_on") <= _month("signed_on"), 1.0).otherwise(F.col("due_level") / F.col("signed_level"))
    both = signed.join(due, "contract_id", "left").withColumn("amount", F.col("price") * factor)
    counted = F.col("amount").isNotNull()
    return both.groupBy("contract_id").agg(
        F.count("is_instalment").alias("n_instalments"), F.count_if(F.col("is_instalment").isNotNull() & ~counted).alias("n_open"),
        F.coalesce(F.sum(F.when(counted, F.col("price"))), F.lit(0.0)).alias("nominal"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("corrected"))
