"""Annual recurring revenue (ARR) and its monthly movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, row_number, when

from rosterflow.functions.text import parse_amount
from rosterflow.functions.times import month_from_number, month_number
from rosterflow.operators.attributes import pivot_attributes
from rosterflow.operators.joins import attach_counts
from rosterflow.plans.subscriptions.posts import LINE_TOTAL_KEY
from rosterflow.plans.subscriptions.terms import read_owned_terms
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize

PAYMENTS_PER_YEAR = {"week": 52, "month": 12, "year": 1}

# Movement type -> SQL predicate on a customer's ARR delta (`change`) and resulting ARR (`value`).
# A customer's first change is always an increase from 0.
MOVEMENTS = {
    "gained": "is_first",
    "returned": "value = change AND NOT is_first",
    "expanded": "change > 0 AND value > change",
    "contracted": "change < 0 AND value > 0",
    "lost": "value = 0",
}


def with_annual_value(
    terms: DataFrame, order_items: DataFrame, order_item_meta: DataFrame
) -> DataFrame:
    """Add `annual_value`: the sum of the term's own parseable line totals times payments per year, floored at 0."""
    prices = (
        order_items.filter("order_item_type = 'line_item'")
        .join(
            pivot_attributes(
                order_item_meta, "order_item_id", {LINE_TOTAL_KEY: "total"}
            ),
            "order_item_id",
        )
        .groupBy(col("order_id").alias("subscription_id"))
        .agg(F.sum(parse_amount("total")).alias("price"))
    )
    payments_per_year = coalesce(
        *(when(col("plan") == plan, count) for plan, count in PAYMENTS_PER_YEAR.items())
    )
    annual_value = greatest(
        col("price").cast("decimal(26,2)") * payments_per_year, lit(0)
    )
    return (
        terms.join(prices, "subscription_id", "left")
        .withColumn("annual_value", annual_value)
        .drop("price")
    )


def recurring_revenue_movements(spark: SparkSession, source: str) -> DataFrame:
    """Break down each month's ARR change into new business, reactivation, expansion, contraction and churn.

    Each term contributes a positive delta in its start month and a negative delta in its end month. Deltas are first
    netted per customer and month, so terms are not exploded by month and every window has at most one row per month.
    """
    item_tables = read_tables(spark, source, "order_items", "order_item_meta")
    arr_deltas = materialize(
        with_annual_value(read_owned_terms(spark, source), *item_tables)
        .withColumns(
            {"start": month_number("started_at"), "stop": month_number("ended_at")}
        )
        .selectExpr(
            "user_id",
            "stack(2, start, annual_value, stop, -annual_value) AS (month, change)",
        )
        .filter("month IS NOT NULL")
        .groupBy("user_id", "month")
        .agg(F.sum("change").alias("change"))
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    agg_exprs = (
        expr(f"sum(IF({condition}, abs(change), NULL)) AS {name}")
        for name, condition in MOVEMENTS.items()
    )
    movements = (
        arr_deltas.filter("change != 0")
        .withColumns(
            {
                "value": F.sum("change").over(user_window),
                "is_first": row_number().over(user_window) == 1,
            }
        )
        .groupBy("month")
        .agg(F.sum("change").alias("net"), *agg_exprs)
    )
    months = attach_counts(
        arr_deltas.selectExpr("explode(sequence(min(month), max(month))) AS month"),
        movements,
        "month",
    )
    closing_arr = F.sum("net").over(Window.orderBy("month"))
    return months.withColumns(
        {"opening": closing_arr - col("net"), "closing": closing_arr}
    ).select(
        month_from_number("month").alias("month_start"),
        *(
            col(name).cast("decimal(28,2)")
            for name in ("opening", *MOVEMENTS, "closing")
        ),
    )
