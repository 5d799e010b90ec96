"""What the gold queries return, stated in DuckDB's SQL. The tests compare the two."""

from lakekit.silver.sql import latest

_SALES = "(FROM transactions_silver WHERE _is_current)"
_REVENUE = "sum(amount)::DECIMAL(28,2)"
_MONTH = "strftime(transaction_date, '%Y-%m')"
_GROWTH = """
    CASE WHEN prev_month_revenue > 0
         THEN 100 * (monthly_revenue - prev_month_revenue)::DOUBLE / prev_month_revenue END
"""
_KPIS = f"""
    {_REVENUE} AS revenue_30d, count(transaction_id) AS orders_30d,
    count(DISTINCT customer_id) AS active_customers_30d, avg(amount) AS aov_30d,
    (sum(if(status = 'completed', amount, 0)) FILTER (_is_current))::DECIMAL(28,2)
        AS net_revenue_30d
"""


def _build_rfm_scores_sql(condition: str) -> str:
    return f"""(
    WITH buyers AS (
        SELECT customer_id, max(transaction_date) AS last_purchase_date,
               count(transaction_id) AS frequency, {_REVENUE} AS monetary_value,
               (DATE '2025-06-30' - max(transaction_date))::INT AS recency_days
        FROM {_SALES} WHERE {condition} GROUP BY customer_id
    ), scored AS (
        SELECT *,
            ntile(4) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id NULLS FIRST)::INT
                AS r_score,
            ntile(4) OVER (ORDER BY frequency, customer_id NULLS FIRST)::INT AS f_score,
            ntile(4) OVER (ORDER BY monetary_value NULLS FIRST, customer_id NULLS FIRST)::INT
                AS m_score
        FROM buyers
    )
    SELECT *, r_score + f_score + m_score AS rfm_score,
           CASE WHEN rfm_score >= 10 THEN 'Champions' WHEN rfm_score >= 8 THEN 'Loyal Customers'
                WHEN rfm_score >= 6 THEN 'Potential Loyalists' WHEN rfm_score >= 4 THEN 'At Risk'
                ELSE 'Lost' END AS customer_segment
    FROM scored)"""


DAILY_REVENUE = f"""
SELECT transaction_date, product_id, region, channel,
       {_REVENUE} AS total_revenue,
       count(transaction_id) AS transaction_count,
       avg(amount) AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_customers,
       sum(if(status = 'refunded', amount, 0))::DECIMAL(28,2) AS refund_amount,
       count(*) FILTER (status = 'completed') AS completed_count,
       completed_count / nullif(transaction_count, 0) AS completion_rate,
       (total_revenue - refund_amount)::DECIMAL(29,2) AS net_revenue
FROM {_SALES}
GROUP BY transaction_date, product_id, region, channel
"""

CUSTOMER_360 = f"""
SELECT customers.customer_id, full_name, email, region, tier, buyers.* EXCLUDE (customer_id)
FROM customers_silver AS customers
LEFT JOIN {_build_rfm_scores_sql("true")} AS buyers ON customers.customer_id = buyers.customer_id
WHERE _is_current
"""

PRODUCT_PERFORMANCE = f"""
WITH monthly AS (
    SELECT {_MONTH} AS year_month, product_id, category, {_REVENUE} AS monthly_revenue,
           count(transaction_id) AS monthly_orders, count(DISTINCT customer_id) AS monthly_buyers
    FROM {_SALES} GROUP BY ALL
), compared AS (
    SELECT *, lag(monthly_revenue) OVER (
        PARTITION BY product_id ORDER BY year_month NULLS FIRST, category NULLS FIRST
    ) AS prev_month_revenue
    FROM monthly
)
SELECT *, {_GROWTH} AS mom_growth_pct FROM compared
"""

OPERATIONAL_KPIS = f"""
SELECT '2025-06-30' AS snapshot_date, {_KPIS}
FROM {_SALES}
WHERE transaction_date BETWEEN '2025-05-31' AND '2025-06-30'
"""

TOTALS_AFTER_REBUILD = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           coalesce(sum({revenue}), 0)::DECIMAL(38,2) AS revenue,
           coalesce(sum({orders}), 0)::BIGINT AS order_count
    FROM ({statement})"""
    for name, statement, revenue, orders in (
        ("daily_revenue_summary", DAILY_REVENUE, "total_revenue", "transaction_count"),
        ("customer_360", CUSTOMER_360, "monetary_value", "frequency"),
        (
            "product_performance",
            PRODUCT_PERFORMANCE,
            "monthly_revenue",
            "monthly_orders",
        ),
        ("operational_kpis", OPERATIONAL_KPIS, "revenue_30d", "orders_30d"),
    )
)

REFRESHED_DAILY_REVENUE = f"""
WITH applied AS {latest("transactions_bronze", "transaction_id")}, touched AS (
    SELECT transaction_date AS day FROM applied
    UNION SELECT transaction_date FROM {_SALES} SEMI JOIN applied USING (transaction_id)
), rebuilt AS (
    SELECT transaction_date, product_id, region, channel, {_REVENUE} AS total_revenue,
           count(transaction_id) AS transaction_count,
           count(DISTINCT customer_id) AS unique_customers
    FROM (FROM {_SALES} ANTI JOIN applied USING (transaction_id) UNION ALL BY NAME FROM applied)
    GROUP BY ALL
)
SELECT *, EXISTS (FROM touched WHERE day IS NOT DISTINCT FROM transaction_date) AS refreshed
FROM rebuilt
"""

CALENDAR_GROWTH = f"""
WITH monthly AS (
    SELECT product_id, date_trunc('month', transaction_date) AS month, {_REVENUE} AS revenue
    FROM {_SALES} WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT this.product_id, strftime(this.month, '%Y-%m') AS year_month,
       this.revenue AS monthly_revenue, before.revenue AS prev_month_revenue,
       {_GROWTH} AS mom_growth_pct
FROM monthly AS this
LEFT JOIN monthly AS before
    ON this.product_id IS NOT DISTINCT FROM before.product_id
   AND this.month = before.month + INTERVAL 1 MONTH
"""

_SALES_PER_SNAPSHOT = f"""
    (SELECT range::DATE AS snapshot_date
     FROM range(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 DAY))
    LEFT JOIN {_SALES} ON transaction_date BETWEEN snapshot_date - 30 AND snapshot_date
"""

KPI_BACKFILL = (
    f"SELECT snapshot_date, {_KPIS} FROM {_SALES_PER_SNAPSHOT} GROUP BY snapshot_date"
)

# The true numbers that `estimated_regional_customers` comes close to.
EXACT_REGIONAL_CUSTOMERS = f"""
SELECT snapshot_date, region, count(transaction_id) AS orders_30d,
       count(DISTINCT customer_id) AS active_customers_30d
FROM {_SALES_PER_SNAPSHOT}
WHERE _is_current
GROUP BY ALL
"""

DAILY_METRICS = f"""
WITH wide AS (
    SELECT transaction_date AS date, region, channel, sum(amount)::DOUBLE AS total_revenue,
           count(transaction_id)::DOUBLE AS transaction_count,
           count(DISTINCT customer_id)::DOUBLE AS unique_customers
    FROM {_SALES} GROUP BY ALL
)
SELECT date, region, channel, metric_name, metric_value,
       map_from_entries(list_filter(
           [{{k: 'region', v: region}}, {{k: 'channel', v: channel}}], lambda e: e.v IS NOT NULL
       )) AS dimensions
FROM wide UNPIVOT INCLUDE NULLS (
    metric_value FOR metric_name IN (total_revenue, transaction_count, unique_customers))
"""

SEGMENT_MIGRATION = f"""
SELECT earlier.customer_segment AS from_segment, later.customer_segment AS to_segment,
       count(*) AS customers
FROM {_build_rfm_scores_sql("customer_id NOTNULL AND transaction_date <= '2025-06-30'")} AS later
LEFT JOIN {_build_rfm_scores_sql("customer_id NOTNULL AND transaction_date <= '2025-03-31'")} AS earlier
    USING (customer_id)
GROUP BY ALL
"""

_CUSTOMER_AS_OF_JOIN = """
    LEFT JOIN LATERAL (
        SELECT true AS found, tier, v.region AS home_region, signup_date, credit_amount
        FROM customers_silver AS v
        WHERE v.customer_id = sale.customer_id
          AND v._valid_from <= sale.transaction_date + INTERVAL 86399 SECOND
          AND coalesce(v._valid_to, 'infinity') > sale.transaction_date + INTERVAL 86399 SECOND
        ORDER BY v._valid_from DESC, tier DESC NULLS LAST, v.region DESC NULLS LAST,
                 signup_date DESC NULLS LAST, credit_amount DESC NULLS LAST
        LIMIT 1
    ) ON true
"""

REVENUE_BY_TIER_AT_SALE = f"""
SELECT {_MONTH} AS year_month, found IS NOT NULL AS matched, tier, count(*) AS row_count,
       {_REVENUE} AS revenue
FROM {_SALES} AS sale {_CUSTOMER_AS_OF_JOIN}
GROUP BY ALL
"""


def _build_history_features_sql(party: str) -> str:
    def earlier(aggregate: str, days: str = "UNBOUNDED") -> str:
        frame = f"RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
        return f"{aggregate} OVER (PARTITION BY {party}_id ORDER BY day_no {frame})"

    signals = {
        f"{party}_orders_before": earlier("count(*)"),
        f"{party}_orders_7d": earlier("count(*)", "7"),
        f"{party}_spend_30d": f"coalesce({earlier('sum(amount)', '30')}, 0)::DOUBLE",
        f"{party}_idle_days": f"(day_no - {earlier('max(day_no)')})::INT",
        f"amount_to_{party}_mean": f"amount / nullif({earlier('avg(amount)')}, 0)",
    }
    known = f"{party}_id NOTNULL AND day_no NOTNULL"
    return ", ".join(
        f"if({known}, {value}, NULL) AS {name}" for name, value in signals.items()
    )


FEATURE_TABLE = f"""
WITH sale AS (
    SELECT *, transaction_date - DATE '1970-01-01' AS day_no
    FROM {_SALES} WHERE transaction_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY
        _valid_from DESC, transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST,
        merchant_id DESC NULLS LAST, region DESC NULLS LAST, channel DESC NULLS LAST,
        amount DESC NULLS LAST)
)
SELECT transaction_id, customer_id, merchant_id, transaction_date, channel, amount,
       isodow(transaction_date)::INT AS day_of_week,
       (transaction_date - signup_date::DATE)::INT AS account_age_days,
       if(tier NOTNULL, list_position(['basic', 'plus', 'premium', 'business'], tier), NULL)
           AS tier_level,
       amount::DOUBLE / nullif(credit_amount, 0) AS amount_to_credit,
       (lower(trim(region, ' ')) <> lower(trim(home_region, ' ')))::INT AS away_from_home,
       {_build_history_features_sql("customer")}, {_build_history_features_sql("merchant")},
       _valid_from, NULL::TIMESTAMP AS _valid_to, true AS _is_current,
       (SELECT is_fraud FROM transactions_features labelled
        WHERE labelled._is_current AND labelled.transaction_id = sale.transaction_id
        ORDER BY labelled._valid_from DESC LIMIT 1) AS is_fraud
FROM sale {_CUSTOMER_AS_OF_JOIN}
"""

DASHBOARD_AFTER_REBUILD = f"""
WITH regions AS (
    SELECT {_MONTH} AS year_month, region, sum(amount) AS revenue,
           count(transaction_id) AS order_count
    FROM {_SALES} GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY year_month) AS month_revenue,
       (SELECT count(*) FROM customers_silver customer
        WHERE _is_current AND customer.region IS NOT DISTINCT FROM regions.region)
           AS region_customers,
       '2025-06-30' AS snapshot_date, 2::BIGINT AS quality_runs
FROM regions
"""
