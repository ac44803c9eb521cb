"""Physical plans: no Python per row, filters reach the scan, no global single-task windows."""

import pytest

from .registry import runner

QUERIES = [
    "cast_sales_types", "clean_sales_rfm", "rfm_scores", "monthly_activity", "monthly_aov",
    "top_products_by_profit", "top_products_by_profit_as_written", "category_monthly_profit",
    "trailing_category_revenue", "cohort_matrix", "cohort_retention", "age_extremes",
    "customer_order_summary", "monthly_new_vs_returning_users", "returns_rate_by_category",
    "category_revenue_share", "brand_revenue_by_department", "distribution_center_fulfilment",
    "order_status_mix", "traffic_source_conversion", "country_revenue_by_year",
    "product_line_revenue_year_to_date", "repeat_buyer_interval", "monthly_buyer_lifecycle",
    "customer_revenue_deciles", "brand_repeat_buyers", "customer_activation", "refunds_by_country",
    "basket_size_by_month", "stock_days_to_sell", "cohort_basket_size", "monthly_buyer_lifecycle_by_country",
    "order_status_by_traffic_source",
    "cohort_category_mix", "cohort_traffic_source_retention", "rolling_active_buyers",
    "repeat_order_curve", "category_revenue_alerts",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plan(spark, sf01, name):
    plan = _plan(runner(name)(spark, sf01))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan, marker


def test_date_filter_reaches_scan(spark, sf01):
    plan = _plan(runner("monthly_activity")(spark, sf01))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(created_at), EqualTo(status,completed)" in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(runner("stock_on_hand_by_product")(spark, sf01))
    assert "ReadSchema: struct<product_id:bigint,sold_at:timestamp_ntz,cost:decimal(18,2)>" in plan


@pytest.mark.parametrize("name", ["rfm_scores", "clean_sales_rfm"])
def test_quintiles_without_single_task_ntile(spark, sf01, name):
    plan = _plan(runner(name)(spark, sf01))
    assert "ntile(" not in plan
    assert "RangePartitioning" in plan or "Scan ExistingRDD" in plan


@pytest.mark.parametrize("name", ["age_extremes", "cohort_index"])
def test_group_extremes_without_windows(spark, sf01, name):
    assert "Window [" not in _plan(runner(name)(spark, sf01))


def test_configure_applies_recommended_settings_then_overrides():
    from retailkit.session import RECOMMENDED_CONF, configure

    class Recorder:
        def __init__(self):
            self.conf = {}

        def config(self, key, value):
            self.conf[key] = value
            return self

    got = configure(Recorder(), spark_sql_shuffle_partitions="4000",
                    spark_sql_session_timeZone="UTC").conf
    assert got["spark.sql.shuffle.partitions"] == "4000"
    assert got["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert set(RECOMMENDED_CONF) <= set(got)


def test_monthly_cost_computes_no_sales(spark, sf01):
    plan = _plan(runner("monthly_cost")(spark, sf01))
    assert "sale_price" not in plan and "num_of_item" not in plan
    # The items join their orders once.
    assert plan.count("struct<order_id:bigint,product_id:bigint>") == 1
