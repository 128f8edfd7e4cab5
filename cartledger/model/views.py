"""The model and the KPIs as catalog views, for SQL clients and charting tools.

A catalog can only persist a view as SQL text, so these views reimplement the DataFrame functions in
`model` and `kpis`. Tests verify that both implementations return the same rows and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cartledger.functions.figures import total
from cartledger.model.dimensions import CALENDAR, Calendar, dim_date_sql
from cartledger.model.facts import EXCLUDED_STATUSES
from cartledger.operators.reshape import stack
from cartledger.session import run_concurrently
from cartledger.sources.warehouse import LIVE_VIEW

# The expression summed as each view's control total, to detect changes in its rows.
CONTROL_TOTALS = {
    "dim_date": "date_key",
    "dim_customer": "length(customer_location)",
    "fact_order_items": "total_item_value",
    "kpi_transaction_value_qoq": "total_transaction_value",
    "kpi_customer_acquisition_qoq": "new_customers",
    "kpi_customer_retention_qoq": "retained_customers",
    "kpi_customer_lifetime_value": "customer_lifetime_value",
}


def publish_views(
    spark: SparkSession, namespace: str, calendar: Calendar = CALENDAR
) -> None:
    """Create or replace the seven views in a namespace that contains the cleaned tables."""
    schema = f"`{namespace}`"
    for view_queries in (
        _model_view_queries(schema, calendar),
        _kpi_view_queries(schema),
    ):
        statements = [
            f"CREATE OR REPLACE VIEW {schema}.{name} COMMENT '{LIVE_VIEW}' AS {sql}"
            for name, sql in view_queries.items()
        ]
        run_concurrently(spark, spark.sql, statements)


def view_audit(spark: SparkSession, namespace: str) -> DataFrame:
    """Query each view by name and return its row count, column count and control total."""

    def audit_view(name: str) -> DataFrame:
        view = spark.table(f"`{namespace}`.{name}")
        return view.agg(
            count("*").alias("row_count"),
            lit(len(view.columns)).alias("column_count"),
            total(F.expr(CONTROL_TOTALS[name])).alias("control_total"),
        )

    return stack(run_concurrently(spark, audit_view, CONTROL_TOTALS), "view_name")


def _model_view_queries(schema: str, calendar: Calendar) -> dict[str, str]:
    # The fact view's joins mirror `operators.joins`, so that AQE can split any skewed `order_id`.
    return {
        "dim_date": dim_date_sql(calendar),
        "dim_customer": f"""
            SELECT *, concat(customer_city, ', ', customer_state) AS customer_location
            FROM {schema}.customers""",
        "fact_order_items": f"""
            WITH first_payments AS (
                SELECT order_id, payment_value FROM {schema}.order_payment
                WHERE payment_sequential = 1),
            paid_orders AS (
                SELECT * FROM {schema}.orders JOIN first_payments USING (order_id)
                UNION ALL
                SELECT *, NULL FROM {schema}.orders ANTI JOIN (
                    SELECT greatest(order_id, order_id) AS order_id
                    FROM (SELECT DISTINCT order_id FROM first_payments)) USING (order_id))
            SELECT order_id, order_item_id, customer_id, product_id, seller_id,
                   int(date_format(date(order_purchase_timestamp), 'yyyyMMdd')) AS order_date_key,
                   order_purchase_timestamp, order_approved_at, order_delivered_customer_date,
                   order_estimated_delivery_date, price, freight_value,
                   price + freight_value AS total_item_value, payment_value, order_status,
                   delivery_time_days, target_delivery_time_days
            FROM (SELECT greatest(order_id, order_id) AS order_id, * EXCEPT (order_id)
                  FROM paid_orders)
            JOIN {schema}.order_items USING (order_id)""",
    }


def _kpi_view_queries(schema: str) -> dict[str, str]:
    excluded = ", ".join(f"'{status}'" for status in EXCLUDED_STATUSES)
    sales_subquery = f"""(
        SELECT order_id, customer_id, date(order_purchase_timestamp) AS full_date,
               sum(total_item_value) AS total_item_value
        FROM {schema}.fact_order_items WHERE order_status NOT IN ({excluded}) GROUP BY ALL)"""
    customer_join = f"JOIN {schema}.dim_customer USING (customer_id)"
    date_join = f"JOIN {schema}.dim_date USING (full_date)"
    quarter_cols = "year, quarter, year_quarter"
    quarter_window = "OVER (ORDER BY year, quarter)"
    return {
        "kpi_transaction_value_qoq": f"""
            WITH quarters AS (
                SELECT {quarter_cols}, {_decimal_sql("sum(total_item_value)")} AS value,
                       count(DISTINCT order_id) AS orders
                FROM {sales_subquery} {date_join} GROUP BY ALL)
            SELECT {quarter_cols}, value AS total_transaction_value, orders AS total_orders,
                   {_ratio_sql("value", "orders")} AS aov, earlier AS previous_quarter_value,
                   {_percent_sql("value - earlier", "earlier")} AS transaction_value_growth_pct
            FROM (SELECT *, lag(value) {quarter_window} AS earlier FROM quarters)
            ORDER BY year_quarter""",
        "kpi_customer_acquisition_qoq": f"""
            WITH people AS (
                SELECT customer_unique_id AS person, min(full_date) AS full_date
                FROM {sales_subquery} {customer_join} GROUP BY ALL),
            quarters AS (SELECT {quarter_cols}, count(person) AS won FROM people {date_join} GROUP BY ALL)
            SELECT {quarter_cols}, won AS new_customers, earlier AS previous_quarter_new_customers,
                   {_percent_sql("won - earlier", "earlier")} AS acquisition_growth_pct
            FROM (SELECT *, lag(won) {quarter_window} AS earlier FROM quarters)
            ORDER BY year_quarter""",
        "kpi_customer_retention_qoq": f"""
            WITH visits AS (
                SELECT customer_unique_id AS person, {quarter_cols}, year * 4 + quarter AS step
                FROM {sales_subquery} {customer_join} {date_join} GROUP BY ALL),
            pauses AS (
                SELECT *, step - lag(step) OVER (PARTITION BY person ORDER BY step) AS pause
                FROM visits),
            quarters AS (
                SELECT {quarter_cols}, count(person) AS active_customers,
                       count(person) FILTER (WHERE pause = 1) AS retained_customers
                FROM pauses GROUP BY ALL)
            SELECT * EXCEPT (earlier),
                   {_percent_sql("retained_customers", "earlier")} AS retention_rate_pct
            FROM (SELECT *, lag(active_customers) {quarter_window} AS earlier FROM quarters)
            ORDER BY year_quarter""",
        "kpi_customer_lifetime_value": f"""
            WITH people AS (
                SELECT customer_unique_id, count(DISTINCT order_id) AS orders,
                       {_decimal_sql("sum(total_item_value)")} AS spent,
                       min(full_date) AS first_day, max(full_date) AS last_day,
                       datediff(max(full_date), min(full_date)) AS days
                FROM {sales_subquery} {customer_join} GROUP BY ALL)
            SELECT customer_unique_id, orders AS total_orders, spent AS total_revenue,
                   {_ratio_sql("spent", "orders")} AS aov,
                   {_ratio_sql("orders * 365", "days")} AS purchase_frequency_per_year,
                   {_ratio_sql("days", "365")} AS lifespan_years, spent AS customer_lifetime_value,
                   orders > 1 AS is_repeat_customer,
                   first_day AS first_order_date, last_day AS last_order_date
            FROM people
            ORDER BY spent DESC NULLS FIRST""",
    }


def _decimal_sql(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(20, 2))"


def _divide_sql(numerator: str, denominator: str) -> str:
    return f"try_divide({_decimal_sql(numerator)}, {_decimal_sql(denominator)})"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return _decimal_sql(_divide_sql(numerator, denominator))


def _percent_sql(numerator: str, denominator: str) -> str:
    return _decimal_sql(f"round({_divide_sql(numerator, denominator)}, 4) * 100")
