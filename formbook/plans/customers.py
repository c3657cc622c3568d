"""Cohort scoring applied to panel data from another domain: customers by order year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from formbook.operators.scoring import Baseline, Category
from formbook.runtime import pin
from formbook.sources.tables import read_table

# Aggregate expressions over line items. The panel stores each as an average per order.
_LINE_TOTALS = {
    "lines": "count(*)",
    "kept": "count_if(l_returnflag != 'R')",
    "returned": "count_if(l_returnflag = 'R')",
    "discounted": "count_if(l_discount > 0.045)",
    "discounted_filled": "count_if(l_discount > 0.045 AND l_linestatus = 'F')",
    "deeply_discounted": "count_if(l_discount > 0.085)",
    "bulk": "count_if(l_quantity >= 40)",
    "low_tax": "count_if(l_tax < 0.025)",
    "quantity": "coalesce(sum(l_quantity), 0)",
    "revenue": "coalesce(sum(l_extendedprice), 0)",
}

CUSTOMER_CATEGORIES = [
    Category("keeping", "kept_rate", attempts="lines"),
    Category("filling", "filled_rate", attempts="discounted"),
    Category("bulk", "bulk"),
    Category("quantity", "quantity"),
    Category("low_tax", "low_tax"),
    Category("bargains", "deeply_discounted"),
    Category("urgency", "urgent"),
    Category("returns", "returned", lower_is_better=True),
    Category("revenue", "revenue"),
]


def customer_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer-year against all customers in that year. ``gp`` is the order count."""
    orders, line_items = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    panel = pin(_customer_panel(orders, line_items))
    scores = Baseline(panel, ["season"], CUSTOMER_CATEGORIES).with_scores(panel)
    return scores.select(
        "entity_id", "season", "gp", "experience", "z_total", "n_total"
    )


def _customer_panel(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Build one row per customer and year, aggregating line items per order before the join."""
    order_totals = line_items.groupBy(col("l_orderkey").alias("order_id")).agg(
        *[expr(f"{agg_expr} AS {name}") for name, agg_expr in _LINE_TOTALS.items()]
    )
    valid_orders = orders.filter(
        "o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"
    ).selectExpr(
        "o_orderkey AS order_id",
        "o_custkey AS entity_id",
        "year(o_orderdate) AS season",
        "o_orderpriority = '1-URGENT' AS is_urgent",
    )
    measures = [
        "count(*) AS gp",
        *[f"avg({name}) AS {name}" for name in _LINE_TOTALS],
        "avg(if(is_urgent, lines, 0)) AS urgent",
        "sum(kept) / sum(lines) AS kept_rate",
        "try_divide(sum(discounted_filled), sum(discounted)) AS filled_rate",
    ]
    first_season = F.min("season").over(Window.partitionBy("entity_id"))
    return (
        valid_orders.join(order_totals, "order_id")
        .groupBy("entity_id", "season")
        .agg(*map(expr, measures))
        .withColumn("experience", col("season") - first_season)
    )
