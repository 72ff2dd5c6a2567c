"""Derive a canonical name for each account code from the variants that entities report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, struct

from ledgerlake.functions.parsing import clean_name


def build_name_dictionary(balances: DataFrame, chart: DataFrame) -> DataFrame:
    """Return each reported code's most frequent cleaned name, usage statistics and whether it is in the chart."""
    names = (
        balances.groupBy("account_code", "account_name")
        .count()
        .groupBy("account_code", clean_name(col("account_name")).alias("name"))
        .agg(F.sum("count").alias("rows"))
        .groupBy("account_code")
        .agg(
            F.min(struct(isnull("name"), -col("rows"), "name"))["name"].alias(
                "common_name"
            ),
            count("name").alias("name_variants"),
        )
    )
    usage = balances.groupBy("account_code").agg(
        count_distinct("entity_id").alias("entities"),
        F.min("period_date").alias("first_date"),
        F.max("period_date").alias("last_date"),
    )
    chart_codes = chart.select("account_code", lit(True).alias("in_chart"))
    return (
        names.join(usage, "account_code")
        .join(chart_codes, "account_code", "left")
        .fillna({"in_chart": False})
    )
