"""Runners for the sales-line jobs: cleaning, audits, outliers and sales reports.

Each runner takes a Spark session and a folder of tables and returns the
result as a lazy DataFrame (statistics that feed a filter are computed when
the runner is called).  ``publish_*`` runners also write their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import cleaning, sales_reports
from ..session import scratch_path
from ..sources.sinks import publish_named_table, publish_table
from ..sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines_raw")


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cast_sales_types(_raw(spark, tables_dir))


def clean_table(spark: SparkSession, tables_dir: str, outliers: str = "remove") -> DataFrame:
    """The clean sales table built from the raw order lines."""
    return cleaning.clean_sales_table(_raw(spark, tables_dir), outliers=outliers)


def cast_sales_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir)


def cast_sales_types_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cast_sales_types(_raw(spark, tables_dir), strict=True)


def null_blank_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.null_blank_audit(_raw(spark, tables_dir))


def null_blank_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.null_blank_audit_counts(_raw(spark, tables_dir))


def split_contact_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.split_contact_name(_raw(spark, tables_dir))


def sales_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.add_date_parts(_typed(spark, tables_dir))


def quantity_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quantity_fences(_typed(spark, tables_dir))


def approx_quantity_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quantity_fences(_typed(spark, tables_dir), approximate=True)


def quantity_outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quantity_outliers_iqr(_typed(spark, tables_dir))


def quantity_outliers_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quantity_outliers_zscore(_typed(spark, tables_dir))


def quantity_impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quantity_impute_mean(_typed(spark, tables_dir))


def quantity_outliers_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quantity_outliers_removed(_typed(spark, tables_dir))


def complete_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.complete_rows(cleaning.enrich(_typed(spark, tables_dir)))


def publish_clean_sales_table(
    spark: SparkSession,
    tables_dir: str,
    target: str,
    outliers: str = "remove",
    audit_target: str | None = None,
) -> DataFrame:
    """Build the clean table, write it to ``target`` and return it read back.

    With ``audit_target`` the NULL-or-blank audit of the raw lines is written
    there as a side output of the same run.
    """
    raw = _raw(spark, tables_dir)
    if audit_target:
        publish_table(cleaning.null_blank_audit(raw), audit_target)
    publish_table(cleaning.clean_sales_table(raw, outliers=outliers), target)
    return spark.read.parquet(target)


def publish_sales_lines_quarantine(
    spark: SparkSession, tables_dir: str, loadable_target: str, quarantine_target: str
) -> DataFrame:
    """Write loadable typed lines and quarantined raw lines; return the quarantine."""
    loadable, quarantined = cleaning.split_loadable(_raw(spark, tables_dir))
    publish_table(loadable, loadable_target)
    publish_table(quarantined, quarantine_target)
    return spark.read.parquet(quarantine_target)


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines failing typing or completeness, with reasons (not written)."""
    return cleaning.split_loadable(_raw(spark, tables_dir))[1]


def revenue_by_line_year_dealsize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.revenue_by_line_year_dealsize(clean_table(spark, tables_dir))


def best_month_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.best_month_per_year(clean_table(spark, tables_dir))


def top_line_in_november(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.top_line_in_month(clean_table(spark, tables_dir), month=11)


def top_line_in_uk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.top_line_in_country(clean_table(spark, tables_dir), country="UK")


def country_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.country_revenue_by_year(clean_table(spark, tables_dir))


def product_line_revenue_year_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.product_line_revenue_year_to_date(clean_table(spark, tables_dir))


def clean_sales_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.clean_sales_rfm(clean_table(spark, tables_dir))


def clean_sales_table_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean table (outliers deleted) with its audit side output."""
    root = scratch_path(spark, "clean_sales_table_remove")
    return publish_clean_sales_table(
        spark, tables_dir, f"{root}/clean", "remove", audit_target=f"{root}/null_blank_audit"
    )


def clean_sales_table_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean table with outlier quantities replaced by the mean."""
    root = scratch_path(spark, "clean_sales_table_impute")
    return publish_clean_sales_table(spark, tables_dir, f"{root}/clean", "impute")


def sales_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish loadable and quarantined lines; return the quarantine read back."""
    root = scratch_path(spark, "sales_lines_quarantine")
    return publish_sales_lines_quarantine(
        spark, tables_dir, f"{root}/loadable", f"{root}/quarantine"
    )


def customer_revenue_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.customer_revenue_deciles(clean_table(spark, tables_dir))


def publish_yearly_sales_review(
    spark: SparkSession, tables_dir: str, clean_name: str, review_name: str
) -> DataFrame:
    """Replace the clean sales table and the review made from it, both by name.

    The review reads the clean table by its name, as any other report can.
    """
    publish_named_table(clean_table(spark, tables_dir), clean_name)
    review = sales_reports.yearly_sales_review(spark.table(clean_name))
    return publish_named_table(review, review_name).orderBy("year_id")


def yearly_sales_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_yearly_sales_review(spark, tables_dir, "clean_sales", "yearly_sales_review")


def publish_sales_cube(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Replace the table of sales totals by its name; dashboards filter it by equality and NULL."""
    return publish_named_table(sales_reports.sales_cube(clean_table(spark, tables_dir)), name)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_sales_cube(spark, tables_dir, "sales_cube")
