"""Runners for the predictive jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import models, recommendations
from ..sources.tables import read_tables


def repeat_purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, purchases = read_tables(spark, tables_dir, "rfm_customers", "rfm_purchases")
    return models.repeat_purchase_propensity(customers, purchases)


def customer_lifetime_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, purchases = read_tables(spark, tables_dir, "rfm_customers", "rfm_purchases")
    return models.customer_lifetime_value_forecast(customers, purchases)


def rfm_kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, purchases = read_tables(spark, tables_dir, "rfm_customers", "rfm_purchases")
    return models.rfm_kmeans_clusters(customers, purchases)


def shop_user_repeat_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, orders, items = read_tables(
        spark, tables_dir, "shop_users", "shop_orders", "shop_order_items"
    )
    return models.shop_user_repeat_propensity(users, orders, items)


def item_return_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products, users = read_tables(
        spark, tables_dir, "shop_order_items", "shop_products", "shop_users"
    )
    return models.item_return_risk(items, products, users)


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, items = read_tables(spark, tables_dir, "shop_orders", "shop_order_items")
    return models.monthly_revenue_forecast(orders, items)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, stock = read_tables(spark, tables_dir, "shop_order_items", "stock_units")
    return models.product_demand_forecast(items, stock)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_tables(spark, tables_dir, "shop_order_items", "shop_products")
    return recommendations.product_recommendations(items, products)
