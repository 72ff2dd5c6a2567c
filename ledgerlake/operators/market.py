"""Sector-wide metrics per period. A period spans every entity, so it is never shuffled whole into a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, row_number, when

from ledgerlake.functions.accounts import ratio
from ledgerlake.ledger import STATEMENT_KEY
from ledgerlake.operators.ordering import with_exclusive_running_total
from ledgerlake.operators.staging import checkpoint_rows, apply_join_hint


def sector_summary(statements: DataFrame) -> DataFrame:
    """Compute each period's totals, loss-making entity count, exact median margin and revenue concentration.

    The last two include only statements with positive revenue. Concentration is the Herfindahl-Hirschman
    index (sum of squared revenue shares), from near 0 for an even distribution to 1 for a single entity.
    """
    statements = checkpoint_rows(
        statements.select(*STATEMENT_KEY, "revenue", "expense", "net_result")
    )
    revenue = col("revenue")
    positive_revenue = when(revenue > 0, revenue)
    totals = checkpoint_rows(
        statements.groupBy("period_date").agg(
            count("*").alias("entities"),
            count_if(col("net_result") < 0).alias("loss_makers"),
            *(F.sum(name).alias(name) for name in ("revenue", "expense", "net_result")),
            count(positive_revenue).alias("earners"),
            ratio(
                F.sum(F.pow(positive_revenue, 2)), F.pow(F.sum(positive_revenue), 2)
            ).alias("concentration"),
        )
    )
    margins = statements.filter(revenue > 0).select(
        *STATEMENT_KEY, ratio(col("net_result"), revenue).alias("margin")
    )
    medians = (
        with_exclusive_running_total(
            margins,
            "below",
            lit(1),
            ["margin", "entity_id"],
            partition_by=["period_date"],
        )
        .join(apply_join_hint(totals.select("period_date", "earners")), "period_date")
        .filter(F.abs(col("below") * 2 + 1 - col("earners")) <= 1)
        .groupBy("period_date")
        .agg(avg("margin").alias("median_margin"))
    )
    return totals.join(medians, "period_date", "left").select(
        "period_date",
        "entities",
        "loss_makers",
        "revenue",
        "expense",
        "net_result",
        "median_margin",
        "concentration",
    )


def top_entities_by_revenue(statements: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each period's ``top_n`` statements by revenue, with their shares of total positive revenue.

    Spark pushes the rank limit down into each task before the shuffle.
    """
    revenues = checkpoint_rows(
        statements.filter(col("revenue") > 0).select(
            *STATEMENT_KEY, "revenue", "net_result"
        )
    )
    revenue_window = Window.partitionBy("period_date").orderBy(
        desc("revenue"), "entity_id"
    )
    sector_totals = revenues.groupBy("period_date").agg(
        F.sum("revenue").alias("sector_revenue")
    )
    share = ratio(col("revenue"), col("sector_revenue"))
    return (
        revenues.withColumn("revenue_rank", row_number().over(revenue_window))
        .filter(col("revenue_rank") <= top_n)
        .join(sector_totals, "period_date")
        .select(
            "period_date",
            "revenue_rank",
            "entity_id",
            "revenue",
            "net_result",
            share.alias("revenue_share"),
        )
    )
