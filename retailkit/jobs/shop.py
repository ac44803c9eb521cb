"""Runners for the online-shop jobs: reports, KPI dashboard and cohorts.

Each runner takes a Spark session and a folder of tables and returns the
result as a DataFrame.  ``publish_*`` runners also write their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import audits, baskets, buyers, cohorts, ecommerce, inventory, kpi, revenue
from ..session import checkpoint_root, scratch_path
from ..sources.sinks import publish_named_table, publish_tables, read_published
from ..sources.tables import read_table, read_tables


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.monthly_activity(read_table(spark, tables_dir, "shop_order_items"))


def approx_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.approx_monthly_activity(read_table(spark, tables_dir, "shop_order_items"))


def monthly_aov(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.monthly_aov(read_table(spark, tables_dir, "shop_order_items"))


def age_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.age_extremes(read_table(spark, tables_dir, "shop_users"))


def top_products_by_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, stock = read_tables(spark, tables_dir, "shop_order_items", "stock_units")
    return ecommerce.top_products_by_profit(items, stock)


def top_products_by_profit_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, stock = read_tables(spark, tables_dir, "shop_order_items", "stock_units")
    return ecommerce.top_products_by_profit_as_written(items, stock)


def _trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, orders, products = read_tables(
        spark, tables_dir, "shop_order_items", "shop_orders", "shop_products"
    )
    return ecommerce.trailing_category_revenue(items, orders, products)


def trailing_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trailing(spark, tables_dir)


def daily_category_revenue_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.daily_category_revenue_to_date(_trailing(spark, tables_dir))


def category_monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_tables(spark, tables_dir, "shop_order_items", "shop_products")
    return ecommerce.category_monthly_profit(items, products)


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_tables(spark, tables_dir, "shop_order_items", "shop_products")
    return ecommerce.category_revenue_share(items, products)


def brand_revenue_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_tables(spark, tables_dir, "shop_order_items", "shop_products")
    return ecommerce.brand_revenue_by_department(items, products)


def brand_repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_tables(spark, tables_dir, "shop_order_items", "shop_products")
    return ecommerce.brand_repeat_buyers(items, products)


def distribution_center_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, orders, products = read_tables(
        spark, tables_dir, "shop_order_items", "shop_orders", "shop_products"
    )
    return ecommerce.distribution_center_fulfilment(items, orders, products)


def category_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_tables(spark, tables_dir, "shop_order_items", "shop_products")
    return ecommerce.category_price_bands(items, products)


def stock_days_to_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.stock_days_to_sell(read_table(spark, tables_dir, "stock_units"))


def stock_on_hand_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.stock_on_hand_by_product(read_table(spark, tables_dir, "stock_units"))


def returns_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_tables(spark, tables_dir, "shop_order_items", "shop_products")
    return ecommerce.returns_rate_by_category(items, products)


def revenue_by_gender_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, users = read_tables(spark, tables_dir, "shop_order_items", "shop_users")
    return ecommerce.revenue_by_gender_age_band(items, users)


def top_products_by_revenue_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_tables(spark, tables_dir, "shop_order_items", "shop_products")
    return ecommerce.top_products_by_revenue_per_category(items, products)


def approx_distinct_buyers_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.approx_distinct_buyers_by_product(
        read_table(spark, tables_dir, "shop_order_items")
    )


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, orders, items = read_tables(
        spark, tables_dir, "shop_users", "shop_orders", "shop_order_items"
    )
    return ecommerce.customer_order_summary(users, orders, items)


def monthly_new_vs_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.monthly_new_vs_returning_users(read_table(spark, tables_dir, "shop_orders"))


def monthly_buyer_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.monthly_buyer_lifecycle(read_table(spark, tables_dir, "shop_orders"))


def monthly_buyer_lifecycle_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, users = read_tables(spark, tables_dir, "shop_orders", "shop_users")
    return ecommerce.monthly_buyer_lifecycle_by_country(orders, users)


def basket_size_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.basket_size_by_month(read_table(spark, tables_dir, "shop_order_items"))


def order_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.order_status_mix(read_table(spark, tables_dir, "shop_orders"))


def order_status_by_traffic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, orders = read_tables(spark, tables_dir, "shop_users", "shop_orders")
    return ecommerce.order_status_by_traffic_source(users, orders)


def traffic_source_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, orders = read_tables(spark, tables_dir, "shop_users", "shop_orders")
    return ecommerce.traffic_source_conversion(users, orders)


def repeat_buyer_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.repeat_buyer_interval(read_table(spark, tables_dir, "shop_orders"))


def order_fulfilment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ecommerce.order_fulfilment_times(read_table(spark, tables_dir, "shop_orders"))


def products_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_ordered_together(read_table(spark, tables_dir, "shop_order_items"))


def order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, items = read_tables(spark, tables_dir, "shop_orders", "shop_order_items")
    return baskets.order_value_percentiles(orders, items)


def stock_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.stock_roll_forward(read_table(spark, tables_dir, "stock_units"))


def stockout_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.stockout_periods(read_table(spark, tables_dir, "stock_units"))


def returns_by_distribution_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_tables(spark, tables_dir, "shop_order_items", "shop_products")
    return ecommerce.returns_by_distribution_center(items, products)


def publish_order_item_link_audit(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Publish the audit and the items that fail a check as one version; return the audit.

    ``read_published(spark, target, "failed_items")`` lists those items with the
    names of all checks they fail.
    """
    checkpoint_root(spark)
    links = audits.order_item_links(*read_tables(
        spark, tables_dir, "shop_order_items", "shop_orders", "shop_users", "shop_products", "stock_units"
    )).checkpoint()  # both tables come from one pass over the links
    failed = links.filter(F.size("failed_checks") > 0)
    publish_tables(spark, {"audit": audits.order_item_link_audit(links), "failed_items": failed}, target)
    return read_published(spark, target, "audit")


def order_item_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_order_item_link_audit(
        spark, tables_dir, scratch_path(spark, "order_item_link_audit")
    )


def rolling_active_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.rolling_active_buyers(read_table(spark, tables_dir, "shop_order_items"))


def repeat_order_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.repeat_order_curve(read_table(spark, tables_dir, "shop_orders"))


def category_revenue_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.category_revenue_alerts(
        *read_tables(spark, tables_dir, "shop_order_items", "shop_orders", "shop_products")
    )


def publish_order_history_features(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Replace the feature table by its name; models join it to their labels on ``order_id``."""
    orders, items = read_tables(spark, tables_dir, "shop_orders", "shop_order_items")
    return publish_named_table(buyers.order_history_features(orders, items), name)


def order_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_order_history_features(spark, tables_dir, "order_history_features")


def publish_net_sales_statement(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Replace the monthly statement by its name."""
    items, stock = read_tables(spark, tables_dir, "shop_order_items", "stock_units")
    return publish_named_table(revenue.net_sales_statement(items, stock), name).orderBy("month_year")


def net_sales_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_net_sales_statement(spark, tables_dir, "net_sales_statement")


# Monthly KPIs.

def _base(spark: SparkSession, tables_dir: str, as_written: bool = False) -> DataFrame:
    orders, items, products = read_tables(
        spark, tables_dir, "shop_orders", "shop_order_items", "shop_products"
    )
    return kpi.monthly_base(orders, items, products, as_written=as_written)


def _sales_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, items = read_tables(spark, tables_dir, "shop_orders", "shop_order_items")
    return kpi.monthly_base(orders, items, products=None)


def monthly_tpv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.monthly_tpv(_sales_base(spark, tables_dir))


def monthly_tpo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.monthly_tpo(_sales_base(spark, tables_dir))


def monthly_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.monthly_cost(_base(spark, tables_dir))


def monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.monthly_profit(_base(spark, tables_dir))


def profit_to_cost_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.profit_to_cost_ratio(_base(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.monthly_growth(_sales_base(spark, tables_dir))


def publish_kpi_dashboard(
    spark: SparkSession, tables_dir: str, target: str, as_written: bool = False
) -> DataFrame:
    """Publish the dashboard as the newest version under ``target`` and read it back.

    Publishing again replaces what readers of ``read_published`` see; earlier
    versions stay on disk.
    """
    dashboard = kpi.kpi_dashboard(_base(spark, tables_dir, as_written), as_written)
    publish_tables(spark, {"dashboard": dashboard.repartition(1)}, target,
                   sort_by={"dashboard": ["year", "month"]})
    return read_published(spark, target, "dashboard")


def kpi_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_kpi_dashboard(spark, tables_dir, scratch_path(spark, "kpi_dashboard"))


def kpi_dashboard_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_kpi_dashboard(
        spark, tables_dir, scratch_path(spark, "kpi_dashboard_as_written"), as_written=True
    )


# Cohorts.

def _cohort_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, items, users, products = read_tables(
        spark, tables_dir, "shop_orders", "shop_order_items", "shop_users", "shop_products"
    )
    return cohorts.cohort_base(orders, items, users, products)


def cohort_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cohort_base(spark, tables_dir)


def cohort_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_index(_cohort_base(spark, tables_dir))


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_activity(cohorts.cohort_index(_cohort_base(spark, tables_dir)))


def approx_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.approx_cohort_activity(cohorts.cohort_index(_cohort_base(spark, tables_dir)))


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohort_activity(spark, tables_dir))


def cohort_matrix_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    indexed = cohorts.cohort_index(_cohort_base(spark, tables_dir), as_written=True)
    return cohorts.cohort_matrix(cohorts.cohort_activity(indexed))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohort_matrix(spark, tables_dir))


def cohort_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_churn(cohort_matrix(spark, tables_dir))


def cohort_revenue_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_revenue_per_user(cohort_activity(spark, tables_dir))


def publish_cohort_report(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write matrix, retention and churn as one version; return retention read back.

    The matrix is computed once and checkpointed, so all three tables come
    from the same read of the inputs.
    """
    matrix = cohort_matrix(spark, tables_dir).checkpoint(eager=True)
    publish_tables(
        spark,
        {
            "cohort_matrix": matrix,
            "cohort_retention": cohorts.cohort_retention(matrix),
            "cohort_churn": cohorts.cohort_churn(matrix),
        },
        target,
        sort_by={n: ["cohort_date"] for n in ("cohort_matrix", "cohort_retention", "cohort_churn")},
    )
    return read_published(spark, target, "cohort_retention").orderBy("cohort_date")


def cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_cohort_report(spark, tables_dir, scratch_path(spark, "cohort_report"))


def cohort_basket_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_basket_size(read_table(spark, tables_dir, "shop_orders"))


def cohort_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, items, products = read_tables(
        spark, tables_dir, "shop_orders", "shop_order_items", "shop_products"
    )
    return cohorts.cohort_category_mix(orders, items, products)


def cohort_traffic_source_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, users = read_tables(spark, tables_dir, "shop_orders", "shop_users")
    return cohorts.cohort_traffic_source_retention(orders, users)


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_revenue_retention(cohort_activity(spark, tables_dir))
