"""Monthly metrics and growth per product. `sales` contains current transaction rows.

Window functions run over monthly aggregates, so even top sellers have only a few rows per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.functions.times import year_month
from lakekit.gold import measures


def _month() -> Column:
    return F.trunc("transaction_date", "month").alias("month")


def _with_growth(monthly_totals: DataFrame, previous_revenue: Column) -> DataFrame:
    previous = F.col("prev_month_revenue")
    change = (F.col("monthly_revenue") - previous).cast("double")
    return (
        monthly_totals.withColumn("prev_month_revenue", previous_revenue)
        .withColumn(
            "mom_growth_pct",
            F.when(previous > 0, 100 * change / previous.cast("double")),
        )
        .withColumn("month", year_month(F.col("month")))
        .withColumnRenamed("month", "year_month")
    )


def product_performance(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders, buyers and revenue growth by month, product and category.

    Growth is relative to the product's previous row, ordered by month and category. The comparison
    therefore skips months without sales and may use another category in the same month.
    """
    monthly_totals = sales.groupBy(_month(), "product_id", "category").agg(
        measures.revenue().alias("monthly_revenue"),
        measures.count_orders().alias("monthly_orders"),
        measures.count_distinct_customers().alias("monthly_buyers"),
    )
    window = Window.partitionBy("product_id").orderBy("month", "category")
    return _with_growth(monthly_totals, F.lag("monthly_revenue").over(window))


def calendar_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly product revenue and growth over the previous calendar month, if present."""
    dated_sales = sales.filter(F.col("transaction_date").isNotNull())
    monthly_totals = dated_sales.groupBy("product_id", _month()).agg(
        measures.revenue().alias("monthly_revenue")
    )
    window = Window.partitionBy("product_id").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return _with_growth(
        monthly_totals, F.when(is_consecutive, F.lag("monthly_revenue").over(window))
    )
