"""Transaction-level features for training the fraud model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.columns import IS_CURRENT, VALID_FROM, VALID_TO
from lakekit.gold import measures
from lakekit.operators.dedup import latest_per_key
from lakekit.operators.history import (
    current_rows,
    collect_day_blocks,
    join_version_as_of_day,
)
from lakekit.operators.joins import left_join_salting_nulls

# The customer tiers, from lowest to highest.
TIERS = ("basic", "plus", "premium", "business")

_DAY = "transaction_date"
_DETAIL_COLUMNS = (_DAY, "customer_id", "merchant_id", "region", "channel", "amount")


def transaction_features(
    sales: DataFrame, customer_versions: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Build one feature row per transaction ID from the current transactions in `sales`.

    Features are point-in-time correct: they use only the customer version as of the transaction
    date and sales from prior days. Status is excluded because it is finalized later. A feature is
    null if the customer, merchant or date it depends on is unknown. If provided, `labels` must
    have one row per `transaction_id` and is left-joined to the result.

    History features use windows over daily aggregates, limiting even hot keys to one row per day.
    Labels are joined while the data is still partitioned by transaction ID, and the widest feature
    set is joined last to avoid shuffling full-width rows.
    """
    sales_with_id = sales.filter(F.col("transaction_id").isNotNull())
    orders = latest_per_key(
        sales_with_id.select("transaction_id", *_DETAIL_COLUMNS, VALID_FROM),
        ["transaction_id"],
        [VALID_FROM, *_DETAIL_COLUMNS],
    )
    label_columns = [] if labels is None else labels.drop("transaction_id").columns
    label_aliases = {
        name: f"_label_{index}" for index, name in enumerate(label_columns)
    }
    joined = orders
    if labels is not None:
        joined = orders.join(
            labels.withColumnsRenamed(label_aliases), "transaction_id", "left"
        )
    customer_features = _build_daily_customer_features(
        orders, customer_versions, collect_day_blocks(sales, _DAY)
    )
    joined = left_join_salting_nulls(
        joined, _aggregate_prior_days(orders, "merchant"), ["merchant_id", _DAY]
    )
    joined = left_join_salting_nulls(joined, customer_features, ["customer_id", _DAY])

    amount = F.col("amount").cast("double")
    return joined.select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        _DAY,
        "channel",
        "amount",
        (F.weekday(_DAY) + 1).alias("day_of_week"),
        F.datediff(_DAY, "signup_date").alias("account_age_days"),
        "tier_level",
        F.try_divide(amount, "credit_amount").alias("amount_to_credit"),
        (_normalize_text(F.col("region")) != F.col("home_region"))
        .cast("int")
        .alias("away_from_home"),
        *(
            feature
            for entity in ("customer", "merchant")
            for feature in (
                F.col(f"{entity}_orders_before"),
                F.col(f"{entity}_orders_7d"),
                F.col(f"{entity}_spend_30d"),
                F.col(f"{entity}_idle_days"),
                F.try_divide(amount, f"{entity}_mean_amount").alias(
                    f"amount_to_{entity}_mean"
                ),
            )
        ),
        VALID_FROM,
        F.lit(None).cast(orders.schema[VALID_FROM].dataType).alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT),
        *(F.col(alias).alias(name) for name, alias in label_aliases.items()),
    )


def get_latest_labels(versions: DataFrame, label_column: str) -> DataFrame:
    """Return the ID and latest `label_column` value of each transaction with a current version."""
    current = current_rows(versions).select("transaction_id", label_column, VALID_FROM)
    return latest_per_key(current, ["transaction_id"], [VALID_FROM]).drop(VALID_FROM)


def _normalize_text(text: Column) -> Column:
    return F.lower(F.trim(text))


def _build_daily_customer_features(
    orders: DataFrame, versions: DataFrame, day_blocks: list[int]
) -> DataFrame:
    """Build daily customer history features, enriched with customer attributes as of each day."""
    daily_features = join_version_as_of_day(
        _aggregate_prior_days(orders, "customer"),
        versions,
        key="customer_id",
        day=_DAY,
        attributes=["tier", "region", "signup_date", "credit_amount"],
        name="buyer",
        blocks=day_blocks,
        one_per_day=True,
    )
    buyer = F.col("buyer")
    tier_level = F.nullif(F.array_position(F.lit(list(TIERS)), buyer["tier"]), F.lit(0))
    customer_attributes = {
        "tier_level": tier_level.cast("int"),
        "home_region": _normalize_text(buyer["region"]),
        "signup_date": buyer["signup_date"],
        "credit_amount": buyer["credit_amount"],
    }
    return daily_features.withColumns(customer_attributes).drop("buyer")


def _aggregate_prior_days(orders: DataFrame, entity: str) -> DataFrame:
    """Aggregate sales from prior days for each customer or merchant and transaction date."""
    key = f"{entity}_id"
    daily_totals = (
        orders.dropna(subset=[key, _DAY])
        .groupBy(key, _DAY)
        .agg(
            measures.count_orders().alias("orders"),
            measures.revenue().alias("spend"),
            F.count("amount").alias("amounts"),
        )
    )
    window = Window.partitionBy(key).orderBy(F.unix_date(_DAY))

    def sum_before(column: str, days_ago: int = 0) -> Column:
        prior_window = window.rangeBetween(Window.unboundedPreceding, -days_ago - 1)
        return F.coalesce(F.sum(column).over(prior_window), F.lit(0))

    # Subtract two running totals, because Spark recomputes a sliding window frame for every row.
    def rolling_sum(column: str, window_days: int) -> Column:
        return sum_before(column) - sum_before(column, window_days)

    mean_amount = measures.mean(sum_before("spend"), sum_before("amounts"))
    return daily_totals.select(
        key,
        _DAY,
        sum_before("orders").alias(f"{entity}_orders_before"),
        rolling_sum("orders", 7).alias(f"{entity}_orders_7d"),
        rolling_sum("spend", 30).cast("double").alias(f"{entity}_spend_30d"),
        F.datediff(_DAY, F.lag(_DAY).over(window)).alias(f"{entity}_idle_days"),
        mean_amount.alias(f"{entity}_mean_amount"),
    )
