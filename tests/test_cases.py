"""Hand-computed cases on small tables built here, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailkit.functions.columns import parse_month_day_year, parse_whole_number, percent_label
from retailkit.operators.ranking import global_ntile, top_per_group
from retailkit.operators.stats import exact_percentiles
from retailkit.plans import cleaning, cohorts, ecommerce, kpi, rfm, sales_reports
from retailkit.sources.tables import RAW_ORDER_LINE_COLUMNS, SCHEMAS


def make(spark, table, rows):
    """A frame of ``table``'s schema; columns missing from a row dict are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema
    )


def raw_lines(spark, rows):
    base = {c: f"x{i}" for i, c in enumerate(RAW_ORDER_LINE_COLUMNS)}
    base.update(
        ordernumber="1", quantityordered="10", priceeach="1.00", orderlinenumber="1",
        sales="10.00", orderdate="1/2/2004 0:00", msrp="2",
    )
    return make(spark, "order_lines_raw", [{**base, **r} for r in rows])


def ts(*args):
    return dt.datetime(*args)


def test_lenient_typing(spark):
    df = spark.createDataFrame(
        [(" 12.75 ", "3/7/2004 0:00"), ("", "03/07/2004 00:00"), ("35.0", "2/30/2004 0:00"),
         ("n/a", "2004-02-03 00:00:00"), ("12a", ""), (None, None), ("7.5", "11/20/2003 14:29")],
        "q string, d string",
    )
    got = df.select(
        cleaning.typed_value("quantityordered", F.col("q")).alias("q"),
        parse_whole_number("q").alias("w"),
        parse_month_day_year("d").alias("d"),
    ).collect()
    assert [r.q for r in got] == [
        Decimal("12.75"), None, Decimal("35"), None, None, None, Decimal("7.5")
    ]
    assert [r.w for r in got] == [None, None, 35, None, None, None, None]
    assert [r.d for r in got] == [
        ts(2004, 3, 7), ts(2004, 3, 7), None, None, None, None, ts(2003, 11, 20, 14, 29)
    ]


def test_strict_typing_raises(spark):
    raw = raw_lines(spark, [{"quantityordered": "12a"}])
    with pytest.raises(Exception, match="quantityordered"):
        cleaning.cast_sales_types(raw, strict=True).collect()


def test_audit_reports_null_and_blank_only(spark):
    raw = raw_lines(spark, [{"sales": None}, {"sales": ""}, {"sales": " "}, {"sales": "1"}])
    audit = cleaning.null_blank_audit(raw).collect()
    assert sorted((str(r.sales), r.failed_column) for r in audit) == [
        ("", "sales"), ("None", "sales")
    ]
    counts = {r.failed_column: r for r in cleaning.null_blank_audit_counts(raw).collect()}
    assert len(counts) == 6
    assert (counts["sales"].null_rows, counts["sales"].blank_rows) == (1, 1)
    assert counts["orderdate"].failed_rows == 0


def test_contact_name_split(spark):
    raw = raw_lines(spark, [{"contactfullname": n} for n in ["ann lee", "solo", "a b c", "x  y", None]])
    got = [(r.contactfirstname, r.contactlastname)
           for r in cleaning.split_contact_name(raw).collect()]
    assert got == [("ann", "lee"), ("solo", ""), ("a", "b"), ("x", ""), (None, None)]


@pytest.fixture()
def quantities(spark):
    raw = raw_lines(spark, [{"quantityordered": q} for q in ["10", "20", "30", "40", "200", None]])
    return cleaning.cast_sales_types(raw)


def test_fences_and_outliers(quantities):
    f = cleaning.quantity_fences(quantities).first()
    assert (f.q1, f.q3, f.iqr, f.lower_bound, f.upper_bound) == (20, 40, 20, -10, 70)
    assert [r.quantityordered for r in cleaning.quantity_outliers_iqr(quantities).collect()] == [
        Decimal("200")
    ]
    assert cleaning.quantity_outliers_zscore(quantities).count() == 0
    imputed = sorted(
        (r.quantityordered for r in cleaning.quantity_impute_mean(quantities).collect()),
        key=lambda v: (v is None, v),
    )
    assert imputed == [Decimal(x) for x in ["10", "20", "30", "40", "60"]] + [None]
    kept = cleaning.quantity_outliers_removed(quantities).collect()
    assert len(kept) == 5 and any(r.quantityordered is None for r in kept)


def test_percentile_methods_agree(spark):
    df = spark.range(1, 1001).select((F.col("id") * 7 % 101).alias("v"))
    a = exact_percentiles(df, "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    b = exact_percentiles(df, "v", [0.25, 0.5, 0.75], ["a", "b", "c"], method="brackets").first()
    assert tuple(a) == pytest.approx(tuple(b))


def test_zscore_cases(spark):
    raw = raw_lines(spark, [{"quantityordered": "10"}] * 15 + [{"quantityordered": "170"}])
    rows = cleaning.quantity_outliers_zscore(cleaning.cast_sales_types(raw)).collect()
    assert len(rows) == 1
    assert (rows[0].avg, rows[0].stddev, rows[0].z_score) == pytest.approx((20, 40, 3.75))
    flat = cleaning.cast_sales_types(raw_lines(spark, [{"quantityordered": "5"}] * 4))
    assert cleaning.quantity_outliers_zscore(flat).count() == 0


def test_complete_rows_keep_blank_text(spark):
    raw = raw_lines(spark, [{"addressline2": None}, {"addressline2": ""}])
    kept = cleaning.complete_rows(cleaning.enrich(cleaning.cast_sales_types(raw))).collect()
    assert [r.addressline2 for r in kept] == [""]


def test_ntile_small_and_against_window(spark):
    seven = spark.range(7).withColumnRenamed("id", "k")
    got = [r.t for r in global_ntile(seven, 5, ["k"], "t").orderBy("k").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]
    # Many ties on the metric: a third of all rows share one value.
    df = spark.range(0, 2003).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 17).alias("m")
    ).repartition(5)
    mine = global_ntile(df, 5, [F.col("m").desc(), "id"], "t")
    ref = df.withColumn("t", F.ntile(5).over(Window.orderBy(F.col("m").desc(), "id")))
    assert sorted(map(tuple, mine.select("id", "t").collect())) == sorted(
        map(tuple, ref.select("id", "t").collect())
    )
    for n in range(1, 12):
        small = spark.range(n)
        a = [r.t for r in global_ntile(small, 5, ["id"], "t").orderBy("id").collect()]
        b = [r.t for r in small.withColumn("t", F.ntile(5).over(Window.orderBy("id")))
             .orderBy("id").collect()]
        assert a == b


def test_topk_with_ties(spark):
    df = spark.createDataFrame([(1, p) for p in [9, 9, 8, 7, 6, 5, 4]], "g int, profit int")
    order = [F.col("profit").desc()]
    assert top_per_group(df, ["g"], order, k=5, method="dense_rank").count() == 6
    assert top_per_group(df, ["g"], order, k=5, method="rank").count() == 5


def _clean_rows(spark, rows):
    """Clean-table rows with the columns the reports read."""
    return spark.createDataFrame(
        rows, "productline string, year_id int, month_id int, sales decimal(18,2), "
              "orderdate timestamp_ntz, country string, customername string, ordernumber bigint",
    )


def test_november_line_by_rows_not_revenue(spark):
    d = ts(2004, 11, 3)
    clean = _clean_rows(spark, [
        ("A", 2004, 11, Decimal(1), d, "UK", "c", 1), ("A", 2004, 11, Decimal(1), d, "UK", "c", 2),
        ("B", 2004, 11, Decimal(100), d, "UK", "c", 3),
    ])
    got = sales_reports.top_line_in_month(clean, 11).collect()
    assert [(r.productline, r.order_number, r.rank) for r in got] == [("A", 2, 1)]


def test_best_customers_compare_as_numbers(spark):
    scores = spark.createDataFrame([(1, "511"), (2, "511"), (3, "455")],
                                   "customer_id bigint, rfm_score string")
    got = sorted(r.customer_id for r in rfm.rfm_best_customers(scores).collect())
    assert got == [1, 2]


def test_monthly_activity_and_aov(spark):
    items = make(spark, "shop_order_items", [
        {"id": 1, "order_id": 1, "user_id": 7, "status": "completed",
         "created_at": ts(2020, 5, 1), "sale_price": Decimal(10)},
        {"id": 2, "order_id": 1, "user_id": 7, "status": "completed",
         "created_at": ts(2020, 5, 2), "sale_price": Decimal(20)},
        {"id": 3, "order_id": 2, "user_id": 7, "status": "completed",
         "created_at": ts(2020, 5, 3), "sale_price": Decimal(30)},
        {"id": 4, "order_id": 3, "user_id": 8, "status": "Completed",
         "created_at": ts(2020, 5, 3), "sale_price": Decimal(30)},
        {"id": 5, "order_id": 4, "user_id": 9, "status": "completed",
         "created_at": ts(2022, 4, 30, 0, 0), "sale_price": Decimal(5)},
        {"id": 6, "order_id": 5, "user_id": 9, "status": "completed",
         "created_at": ts(2022, 4, 30, 8, 0), "sale_price": Decimal(5)},
    ])
    act = {r.month_year: r for r in ecommerce.monthly_activity(items).collect()}
    assert (act["2020-05"].total_users, act["2020-05"].total_orders) == (1, 3)
    assert act["2022-04"].total_orders == 1
    aov = {r.month_year: r for r in ecommerce.monthly_aov(items).collect()}
    assert aov["2020-05"].average_order_value == Decimal(30)


def test_item_month_versus_order_month(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "user_id": 1, "status": "completed", "created_at": ts(2021, 1, 31, 20),
         "num_of_item": 1},
    ])
    items = make(spark, "shop_order_items", [
        {"id": 1, "order_id": 1, "user_id": 1, "product_id": 1, "status": "completed",
         "created_at": ts(2021, 2, 1, 2), "sale_price": Decimal(10)},
    ])
    products = make(spark, "shop_products", [{"id": 1, "cost": Decimal(4)}])
    assert [r.month_year for r in ecommerce.monthly_activity(items).collect()] == ["2021-02"]
    tpv = kpi.monthly_tpv(kpi.monthly_base(orders, items, products)).collect()
    assert [(r.year, r.month, r.tpv) for r in tpv] == [(2021, 1, Decimal(10))]


def test_age_extremes_single_user_gender(spark):
    users = make(spark, "shop_users", [
        {"id": 1, "first_name": "a", "gender": "F", "age": 30},
        {"id": 2, "first_name": "b", "gender": "M", "age": 20},
        {"id": 3, "first_name": "c", "gender": "M", "age": None},
        {"id": 4, "first_name": "d", "gender": "M", "age": 50},
    ])
    rows = {(r.first_name, r.tag): r["count"] for r in ecommerce.age_extremes(users).collect()}
    assert rows == {("a", "youngest"): 1, ("a", "oldest"): 1, ("c", "youngest"): 1,
                    ("d", "oldest"): 1}


def test_profit_report_and_fan_out(spark):
    items = make(spark, "shop_order_items", [
        {"id": 1, "order_id": 1, "product_id": 5, "status": "completed",
         "created_at": ts(2022, 3, 4), "sale_price": Decimal(30)},
    ])
    stock = make(spark, "stock_units", [
        {"id": i, "product_id": 5, "product_name": "p", "cost": Decimal(10)} for i in range(3)
    ])
    r = ecommerce.top_products_by_profit(items, stock).first()
    assert (r.sales, r.cost, r.profit, r.month_year) == (30, 10, 20, ts(2022, 3, 1))
    w = ecommerce.top_products_by_profit_as_written(items, stock).first()
    assert (w.sales, w.cost, w.profit) == (90, 30, 60)


def _base(spark, tpvs, costs):
    rows = [(2020, m + 1, Decimal(t), 1, Decimal(c), True, True)
            for m, (t, c) in enumerate(zip(tpvs, costs))]
    return spark.createDataFrame(
        rows, "year int, month int, tpv decimal(38,2), tpo bigint, total_cost decimal(38,2), "
              "_has_sales boolean, _has_cost boolean",
    )


def test_ratio_and_growth_labels(spark):
    base = _base(spark, [5, 150, 120], [0, 50, 40])
    ratio = [r.profit_to_cost_ratio for r in kpi.profit_to_cost_ratio(base).orderBy("month").collect()]
    assert ratio == [Decimal(0), Decimal(2), Decimal(2)]
    growth = kpi.monthly_growth(_base(spark, [100, 150, 120], [1, 1, 1])).orderBy("month")
    assert [r.revenue_growth for r in growth.collect()] == ["0%", "50.00%", "-20.00%"]
    as_written = kpi.monthly_growth(_base(spark, [100, 150, 120], [1, 1, 1]), as_written=True)
    assert [r.revenue_growth for r in as_written.orderBy("month").collect()] == [
        "0%", "0.50%", "-0.20%"
    ]
    zero_prev = kpi.monthly_growth(_base(spark, [0, 10], [1, 1])).orderBy("month").collect()
    assert [r.revenue_growth for r in zero_prev] == ["0%", None]


def test_cohort_example(spark):
    buys = [(1, ts(2020, 1, 31)), (1, ts(2020, 2, 1)), (2, ts(2020, 1, 10)), (2, ts(2020, 3, 5)),
            (3, ts(2020, 2, 2))]
    base = spark.createDataFrame(
        [(i + 1, 1, 1, u, Decimal(10), t) for i, (u, t) in enumerate(buys)],
        "order_id bigint, product_id bigint, num_of_item int, user_id bigint, "
        "sale_price decimal(18,2), created_at timestamp_ntz",
    )
    matrix = {r.cohort_date: (r.m1, r.m2, r.m3) for r in
              cohorts.cohort_matrix(cohorts.cohort_activity(cohorts.cohort_index(base))).collect()}
    assert matrix == {"2020-01": (2, 1, 1), "2020-02": (1, 0, 0)}
    written = {r.cohort_date: (r.m1, r.m2, r.m3) for r in cohorts.cohort_matrix(
        cohorts.cohort_activity(cohorts.cohort_index(base, as_written=True))).collect()}
    assert written == {"2020-01": (2, 0, 0), "2020-02": (1, 1, 0), "2020-03": (0, 0, 1)}
    m = cohorts.cohort_matrix(cohorts.cohort_activity(cohorts.cohort_index(base)))
    ret = {r.cohort_date: (r.m1, r.m2, r.m13) for r in cohorts.cohort_retention(m).collect()}
    assert ret["2020-01"] == ("100.00%", "50.00%", "0.00%")


def test_retention_and_churn_rounding(spark):
    cols = ", ".join(f"m{i} bigint" for i in range(1, 14))
    matrix = spark.createDataFrame([("2020-01", 32, 1) + (0,) * 11, ("2020-02",) + (0,) * 13],
                                   f"cohort_date string, {cols}")
    ret = {r.cohort_date: r for r in cohorts.cohort_retention(matrix).collect()}
    churn = {r.cohort_date: r for r in cohorts.cohort_churn(matrix).collect()}
    assert (ret["2020-01"].m1, ret["2020-01"].m2) == ("100.00%", "3.13%")
    assert (churn["2020-01"].m1, churn["2020-01"].m2, churn["2020-01"].m3) == (
        "0.00%", "96.88%", "100.00%"
    )
    assert ret["2020-02"].m1 is None and churn["2020-02"].m2 is None


def test_percent_label_format(spark):
    df = spark.createDataFrame([(Decimal("1234567.891"),), (Decimal("-0.004"),), (None,)],
                               "v decimal(20,3)")
    assert [r.l for r in df.select(percent_label("v").alias("l")).collect()] == [
        "1234567.89%", "0.00%", None
    ]


def test_staging_csv_keeps_quoted_blank(spark, scratch):
    from retailkit.sources.tables import staging_table

    path = f"{scratch}/lines.csv"
    header = ",".join(RAW_ORDER_LINE_COLUMNS)
    # Made-up lines: a quoted empty quantity stays '' and \N marks a NULL.
    rows = ['1,"",3.5,1,10,1/2/2004 0:00' + ",a" * 15, '2,\\N,3.5,1,10,1/2/2004 0:00' + ",a" * 15]
    with open(path, "w") as f:
        f.write("\n".join([header, *rows]) + "\n")
    got = [r.quantityordered for r in staging_table(spark, path).orderBy("ordernumber").collect()]
    assert got == ["", None]


def test_table_mutations(spark):
    from retailkit.operators.table_ops import add_columns, delete_where, update_where

    df = spark.createDataFrame([(1, 5), (2, None), (3, 50)], "id int, q int")
    added = add_columns(df, {"year_id": "int", "contactlastname": "string"})
    assert added.dtypes[-2:] == [("year_id", "int"), ("contactlastname", "string")]
    assert added.filter("year_id is not null").count() == 0
    updated = update_where(df, F.col("q") > 10, {"q": F.lit(7)})
    assert sorted((r.id, r.q) for r in updated.collect()) == [(1, 5), (2, None), (3, 7)]
    kept = delete_where(df, F.col("q") > 10)
    assert sorted(r.id for r in kept.collect()) == [1, 2]


def test_category_revenue_share(spark):
    items = make(spark, "shop_order_items", [
        # Item 1 delivered twice: the copy must not count again.
        {"id": 1, "order_id": 1, "product_id": 1, "status": "completed",
         "created_at": ts(2021, 3, 2), "sale_price": Decimal(30)},
        {"id": 1, "order_id": 1, "product_id": 1, "status": "completed",
         "created_at": ts(2021, 3, 2), "sale_price": Decimal(30)},
        {"id": 2, "order_id": 2, "product_id": 2, "status": "completed",
         "created_at": ts(2021, 3, 9), "sale_price": Decimal(10)},
        {"id": 3, "order_id": 2, "product_id": 2, "status": "Completed",
         "created_at": ts(2021, 3, 9), "sale_price": Decimal(99)},
        {"id": 4, "order_id": 3, "product_id": 2, "status": "completed",
         "created_at": ts(2021, 3, 10), "sale_price": None},
        {"id": 5, "order_id": 4, "product_id": 1, "status": "completed",
         "created_at": ts(2021, 4, 1), "sale_price": None},
    ])
    products = make(spark, "shop_products", [
        {"id": 1, "category": "Tops"}, {"id": 2, "category": "Jeans"},
    ])
    got = {(r.month_year, r.category): (r.revenue, r.share)
           for r in ecommerce.category_revenue_share(items, products).collect()}
    assert got == {
        ("2021-03", "Tops"): (Decimal(30), 0.75),
        ("2021-03", "Jeans"): (Decimal(10), 0.25),
        ("2021-04", "Tops"): (None, None),
    }


def test_rfm_segment_profile(spark):
    segmented = spark.createDataFrame(
        [(1, 10, 1, Decimal("5.00"), "gone"), (2, 30, 3, Decimal("15.00"), "gone"),
         (3, 2, 9, None, "champion"), (4, 1, 1, Decimal("1.00"), None)],
        "customer_id bigint, r int, f bigint, m decimal(28,2), segment string",
    )
    got = {r.segment: (r.customers, r.avg_r, r.avg_f, r.avg_m)
           for r in rfm.rfm_segment_profile(segmented).collect()}
    assert got == {"gone": (2, 20.0, 2.0, 10.0), "champion": (1, 2.0, 9.0, None)}


def test_brand_revenue_by_department(spark):
    items = make(spark, "shop_order_items", [
        # Item 1 delivered twice: counted once.
        {"id": 1, "order_id": 1, "user_id": 7, "product_id": 1, "status": "completed",
         "created_at": ts(2022, 5, 1), "sale_price": Decimal(40)},
        {"id": 1, "order_id": 1, "user_id": 7, "product_id": 1, "status": "completed",
         "created_at": ts(2022, 5, 1), "sale_price": Decimal(40)},
        # Same buyer, another product of the same brand: one buyer.
        {"id": 2, "order_id": 2, "user_id": 7, "product_id": 2, "status": "completed",
         "created_at": ts(2022, 5, 3), "sale_price": Decimal(20)},
        {"id": 3, "order_id": 3, "user_id": 8, "product_id": 3, "status": "completed",
         "created_at": ts(2022, 5, 4), "sale_price": Decimal(20)},
        # Not completed, unknown product, and a NULL buyer.
        {"id": 4, "order_id": 4, "user_id": 9, "product_id": 3, "status": "returned",
         "created_at": ts(2022, 5, 4), "sale_price": Decimal(500)},
        {"id": 5, "order_id": 5, "user_id": 9, "product_id": 99, "status": "completed",
         "created_at": ts(2022, 5, 4), "sale_price": Decimal(500)},
        {"id": 6, "order_id": 6, "user_id": None, "product_id": 4, "status": "completed",
         "created_at": ts(2022, 6, 1), "sale_price": None},
    ])
    products = make(spark, "shop_products", [
        {"id": 1, "brand": "Acme", "department": "Women"},
        {"id": 2, "brand": "Acme", "department": "Women"},
        {"id": 3, "brand": "Zeta", "department": "Women"},
        {"id": 4, "brand": "Acme", "department": "Men"},
    ])
    got = {(r.month_year, r.department, r.brand): (r.revenue, r.buyers, r.department_share)
           for r in ecommerce.brand_revenue_by_department(items, products).collect()}
    assert got == {
        ("2022-05", "Women", "Acme"): (Decimal(60), 1, 0.75),
        ("2022-05", "Women", "Zeta"): (Decimal(20), 1, 0.25),
        ("2022-06", "Men", "Acme"): (None, 0, None),
    }


def test_distribution_center_fulfilment(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "status": "shipped", "created_at": ts(2022, 1, 31, 20)},
        {"order_id": 2, "status": "processing", "created_at": ts(2022, 2, 1)},
    ])
    items = make(spark, "shop_order_items", [
        # Item 1 delivered twice: counted once.  It ships in February but its
        # order was placed in January, which decides the month.
        {"id": 1, "order_id": 1, "product_id": 1, "status": "shipped",
         "created_at": ts(2022, 2, 1, 2), "shipped_at": ts(2022, 2, 2, 8)},
        {"id": 1, "order_id": 1, "product_id": 1, "status": "shipped",
         "created_at": ts(2022, 2, 1, 2), "shipped_at": ts(2022, 2, 2, 8)},
        {"id": 2, "order_id": 1, "product_id": 2, "status": "shipped",
         "created_at": ts(2022, 2, 1, 2), "shipped_at": ts(2022, 2, 1, 8)},
        # Not shipped yet: counted, not timed.
        {"id": 3, "order_id": 2, "product_id": 1, "status": "processing",
         "created_at": ts(2022, 2, 1)},
        # Its order is unknown: no row.
        {"id": 4, "order_id": 3, "product_id": 1, "status": "shipped",
         "created_at": ts(2022, 2, 1), "shipped_at": ts(2022, 2, 3)},
    ])
    products = make(spark, "shop_products", [
        {"id": 1, "distribution_center_id": 10}, {"id": 2, "distribution_center_id": 10},
    ])
    got = {(r.distribution_center_id, r.month_year): (r.items, r.shipped, r.hours_to_ship)
           for r in ecommerce.distribution_center_fulfilment(items, orders, products).collect()}
    assert got == {(10, "2022-01"): (2, 2, 24.0), (10, "2022-02"): (1, 0, None)}


def test_tpv_weight_is_optional(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "status": "completed", "created_at": ts(2021, 3, 1), "num_of_item": 2},
        {"order_id": 2, "status": "completed", "created_at": ts(2021, 3, 2), "num_of_item": None},
    ])
    items = make(spark, "shop_order_items", [
        {"id": 1, "order_id": 1, "product_id": 1, "status": "completed",
         "created_at": ts(2021, 3, 1), "sale_price": Decimal(10)},
        {"id": 2, "order_id": 1, "product_id": 1, "status": "completed",
         "created_at": ts(2021, 3, 1), "sale_price": Decimal(5)},
        {"id": 3, "order_id": 2, "product_id": 1, "status": "completed",
         "created_at": ts(2021, 3, 2), "sale_price": Decimal(7)},
    ])
    products = make(spark, "shop_products", [{"id": 1, "cost": Decimal(1)}])
    weighted = kpi.monthly_tpv(kpi.monthly_base(orders, items, products)).collect()
    plain = kpi.monthly_tpv(kpi.monthly_base(orders, items, products, weight=None)).collect()
    # Weighted: (10 + 5) × 2, and the order without an item count adds nothing.
    assert [r.tpv for r in weighted] == [Decimal(30)]
    assert [r.tpv for r in plain] == [Decimal(22)]


def test_order_status_mix(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "status": "completed", "created_at": ts(2022, 7, 1)},
        {"order_id": 2, "status": "completed", "created_at": ts(2022, 7, 9)},
        {"order_id": 3, "status": "cancelled", "created_at": ts(2022, 7, 31, 23, 59)},
        {"order_id": 4, "status": "returned", "created_at": ts(2022, 8, 1)},
    ])
    got = {(r.month_year, r.status): (r.orders, r.share)
           for r in ecommerce.order_status_mix(orders).collect()}
    assert got == {
        ("2022-07", "completed"): (2, 2 / 3),
        ("2022-07", "cancelled"): (1, 1 / 3),
        ("2022-08", "returned"): (1, 1.0),
    }


def test_country_revenue_by_year(spark):
    clean = spark.createDataFrame(
        [
            ("UK", dt.date(2004, 1, 5), Decimal("30.00"), 10, "A"),
            ("UK", dt.date(2004, 1, 5), Decimal("10.00"), 10, "A"),
            ("UK", dt.date(2004, 3, 1), Decimal("20.00"), 11, "B"),
            ("USA", dt.date(2004, 6, 1), Decimal("140.00"), 12, "C"),
            # A line without a price and a line without a customer name.
            ("USA", dt.date(2005, 2, 1), None, 13, None),
        ],
        "country string, orderdate date, sales decimal(18,2), ordernumber int, customername string",
    )
    got = {(r.country, r.year_id): (r.revenue, r.order_lines, r.orders, r.customers, r.year_share)
           for r in sales_reports.country_revenue_by_year(clean).collect()}
    assert got == {
        ("UK", 2004): (Decimal("60.00"), 3, 2, 2, 0.3),
        ("USA", 2004): (Decimal("140.00"), 1, 1, 1, 0.7),
        ("USA", 2005): (None, 1, 1, 0, None),
    }


def test_traffic_source_conversion(spark):
    users = make(spark, "shop_users", [
        {"id": 1, "traffic_source": "Search", "created_at": ts(2021, 1, 3)},
        {"id": 2, "traffic_source": "Search", "created_at": ts(2021, 1, 20)},
        {"id": 3, "traffic_source": "Email", "created_at": ts(2021, 1, 5)},
        {"id": 4, "traffic_source": None, "created_at": ts(2021, 2, 1)},
    ])
    orders = make(spark, "shop_orders", [
        # User 1 buys twice: one buyer.
        {"order_id": 1, "user_id": 1, "status": "completed", "created_at": ts(2021, 2, 1)},
        {"order_id": 2, "user_id": 1, "status": "completed", "created_at": ts(2021, 3, 1)},
        # Only cancelled or returned orders: not a buyer.
        {"order_id": 3, "user_id": 2, "status": "cancelled", "created_at": ts(2021, 2, 1)},
        {"order_id": 4, "user_id": 3, "status": "returned", "created_at": ts(2021, 2, 1)},
        # A buyer unknown to the users table, and an order without a user.
        {"order_id": 5, "user_id": 99, "status": "completed", "created_at": ts(2021, 2, 1)},
        {"order_id": 6, "user_id": None, "status": "completed", "created_at": ts(2021, 2, 1)},
        {"order_id": 7, "user_id": 4, "status": "completed", "created_at": ts(2021, 2, 2)},
    ])
    got = {(r.traffic_source, r.signup_month): (r.users, r.buyers, r.conversion)
           for r in ecommerce.traffic_source_conversion(users, orders).collect()}
    assert got == {
        ("Search", "2021-01"): (2, 1, 0.5),
        ("Email", "2021-01"): (1, 0, 0.0),
        (None, "2021-02"): (1, 1, 1.0),
    }


def test_product_line_revenue_year_to_date(spark):
    clean = spark.createDataFrame(
        [
            ("Ships", 2004, 1, Decimal("10.00")), ("Ships", 2004, 1, Decimal("5.00")),
            ("Ships", 2004, 3, Decimal("20.00")), ("Ships", 2005, 1, Decimal("7.00")),
            ("Planes", 2004, 2, Decimal("1.50")),
        ],
        "productline string, year_id int, month_id int, sales decimal(18,2)",
    )
    got = {(r.productline, r.year_id, r.month_id): (r.revenue, r.revenue_to_date)
           for r in sales_reports.product_line_revenue_year_to_date(clean).collect()}
    assert got == {
        ("Ships", 2004, 1): (Decimal("15.00"), Decimal("15.00")),
        ("Ships", 2004, 3): (Decimal("20.00"), Decimal("35.00")),
        ("Ships", 2005, 1): (Decimal("7.00"), Decimal("7.00")),
        ("Planes", 2004, 2): (Decimal("1.50"), Decimal("1.50")),
    }


def test_repeat_buyer_interval_equals_mean_of_consecutive_gaps(spark):
    times = {1: [ts(2021, 1, 1), ts(2021, 1, 3), ts(2021, 1, 7, 12)], 2: [ts(2021, 1, 9)],
             3: [ts(2021, 2, 1), ts(2021, 2, 1), ts(2021, 3, 1)]}
    rows = [{"order_id": 10 * u + i, "user_id": u, "status": "completed", "created_at": t}
            for u, ts_ in times.items() for i, t in enumerate(ts_)]
    rows.append({"order_id": 99, "user_id": None, "status": "completed",
                 "created_at": ts(2020, 1, 1)})
    orders = make(spark, "shop_orders", rows)

    def mean_gap(ts_):
        s = sorted(ts_)
        gaps = [(b - a).total_seconds() / 86400 for a, b in zip(s, s[1:])]
        return sum(gaps) / len(gaps)

    got = {r.cohort_month: (r.buyers, r.repeat_buyers, r.avg_days_between_orders)
           for r in ecommerce.repeat_buyer_interval(orders).collect()}
    assert got["2021-01"][:2] == (2, 1)
    assert got["2021-01"][2] == pytest.approx(mean_gap(times[1]))
    assert got["2021-02"][:2] == (1, 1)
    assert got["2021-02"][2] == pytest.approx(mean_gap(times[3]))
    assert set(got) == {"2021-01", "2021-02"}


def test_category_price_bands(spark):
    products = make(spark, "shop_products", [
        {"id": 1, "category": "Tops", "retail_price": Decimal(10)},
        {"id": 2, "category": "Tops", "retail_price": Decimal(20)},
        {"id": 3, "category": "Tops", "retail_price": Decimal(30)},
        {"id": 4, "category": "Tops", "retail_price": Decimal(40)},
        # One price for the whole category: every product sits in band 1.
        {"id": 5, "category": "Socks", "retail_price": Decimal(5)},
        {"id": 6, "category": "Socks", "retail_price": Decimal(5)},
    ])
    items = make(spark, "shop_order_items", [
        {"id": 1, "product_id": 1, "status": "completed", "sale_price": Decimal(9)},
        {"id": 1, "product_id": 1, "status": "completed", "sale_price": Decimal(9)},
        {"id": 2, "product_id": 4, "status": "completed", "sale_price": Decimal(39)},
        {"id": 3, "product_id": 4, "status": "returned", "sale_price": Decimal(39)},
        {"id": 4, "product_id": 6, "status": "completed", "sale_price": None},
    ])
    got = {(r.category, r.price_band): (r.products, r.items, r.revenue)
           for r in ecommerce.category_price_bands(items, products).collect()}
    assert got == {
        ("Tops", 1): (1, 1, Decimal(9)), ("Tops", 2): (1, 0, None),
        ("Tops", 3): (1, 0, None), ("Tops", 4): (1, 1, Decimal(39)),
        ("Socks", 1): (2, 1, None),
    }


def test_monthly_buyer_lifecycle_matches_brute_force(spark):
    months = {1: [1, 1, 1, 2, 4], 2: [2, 3], 3: [1] * 6, 4: [3, 5, 5]}
    rows = [{"order_id": 100 * u + i, "user_id": u, "status": "completed",
             "created_at": ts(2021, m, 28, 23, 59)}
            for u, ms in months.items() for i, m in enumerate(ms)]
    # Odd rows: an order without a user and an order repeated as is.
    rows.append({"order_id": 1, "user_id": None, "status": "completed", "created_at": ts(2021, 7, 1)})
    rows.append(dict(rows[0]))
    orders = make(spark, "shop_orders", rows)

    expect = {}
    seen = {u: sorted(set(ms)) for u, ms in months.items()}
    for m in sorted({m for ms in seen.values() for m in ms}):
        active = [u for u, ms in seen.items() if m in ms]
        new = [u for u in active if seen[u][0] == m]
        retained = [u for u in active if m - 1 in seen[u]]
        churned = [u for u, ms in seen.items() if m - 1 in ms and m not in ms]
        expect[f"2021-{m:02d}"] = (len(active), len(new), len(retained),
                                   len(active) - len(new) - len(retained), len(churned))
    got = {r.month_year: (r.active_buyers, r.new_buyers, r.retained_buyers,
                          r.reactivated_buyers, r.churned_buyers)
           for r in ecommerce.monthly_buyer_lifecycle(orders).collect()}
    assert got == expect
    assert got["2021-04"] == (1, 0, 0, 1, 2)


def test_customer_revenue_deciles_matches_brute_force(spark):
    lines = [("A", Decimal("50.00")), ("A", Decimal("50.00")), ("B", Decimal("100.00")),
             ("C", Decimal("30.00")), ("D", Decimal("20.00")), ("E", Decimal("20.00")),
             ("F", Decimal("5.00")),
             # A customer whose only line has no price, and a line without a customer.
             ("G", None), (None, Decimal("1000.00"))]
    clean = spark.createDataFrame(lines, "customername string, sales decimal(18,2)")
    got = [(r.decile, r.customers, r.revenue, r.revenue_share, r.cumulative_share)
           for r in sales_reports.customer_revenue_deciles(clean, n=3).orderBy("decile").collect()]

    totals = {}
    for name, sales in lines:
        if name is not None:
            totals[name] = totals.get(name, Decimal(0)) + sales if sales is not None else totals.get(name)
    ranked = sorted(totals, key=lambda c: (totals[c] is None, -(totals[c] or 0), c))
    # NTILE(3) of 7 customers: tiles of 3, 2 and 2.
    tiles = [ranked[:3], ranked[3:5], ranked[5:]]
    grand = float(sum(v for v in totals.values() if v is not None))
    running = 0.0
    expect = []
    for i, tile in enumerate(tiles, 1):
        revenue = sum(totals[c] for c in tile if totals[c] is not None)
        running += float(revenue)
        expect.append((i, len(tile), revenue, float(revenue) / grand, running / grand))
    assert [g[:3] for g in got] == [e[:3] for e in expect]
    for g, e in zip(got, expect):
        assert g[3] == pytest.approx(e[3]) and g[4] == pytest.approx(e[4])
    assert got[0][2] == Decimal("230.00")


def test_brand_repeat_buyers(spark):
    products = make(spark, "shop_products", [
        {"id": 1, "brand": "North"}, {"id": 2, "brand": "North"}, {"id": 3, "brand": "South"},
    ])
    items = make(spark, "shop_order_items", [
        # Buyer 1 buys North in two orders (two products): a repeat buyer.
        {"id": 1, "order_id": 10, "user_id": 1, "product_id": 1, "status": "completed"},
        {"id": 2, "order_id": 11, "user_id": 1, "product_id": 2, "status": "completed"},
        # Buyer 2 buys North twice in one order, and a delivered copy of an item.
        {"id": 3, "order_id": 20, "user_id": 2, "product_id": 1, "status": "completed"},
        {"id": 4, "order_id": 20, "user_id": 2, "product_id": 2, "status": "completed"},
        {"id": 4, "order_id": 20, "user_id": 2, "product_id": 2, "status": "completed"},
        # Buyer 2's second South order was returned, so it does not count.
        {"id": 5, "order_id": 21, "user_id": 2, "product_id": 3, "status": "completed"},
        {"id": 6, "order_id": 22, "user_id": 2, "product_id": 3, "status": "returned"},
        # An item without a buyer.
        {"id": 7, "order_id": 30, "user_id": None, "product_id": 3, "status": "completed"},
    ])
    got = {r.brand: (r.buyers, r.repeat_buyers, r.repeat_share)
           for r in ecommerce.brand_repeat_buyers(items, products).collect()}
    assert got == {"North": (2, 1, 0.5), "South": (1, 0, 0.0)}


def test_customer_activation(spark):
    customers = make(spark, "rfm_customers", [
        {"customer_id": 1, "country": "FR", "signup_date": dt.date(2021, 1, 5)},
        {"customer_id": 2, "country": "FR", "signup_date": dt.date(2021, 1, 20)},
        {"customer_id": 3, "country": "DE", "signup_date": dt.date(2021, 1, 31)},
        {"customer_id": 4, "country": "DE", "signup_date": dt.date(2021, 2, 1)},
    ])
    purchases = make(spark, "rfm_purchases", [
        # Customer 1: the earliest of three lines counts, 10 days after signup.
        {"order_id": 1, "line_number": 1, "customer_id": 1, "order_date": dt.date(2021, 2, 4)},
        {"order_id": 2, "line_number": 1, "customer_id": 1, "order_date": dt.date(2021, 1, 15)},
        {"order_id": 2, "line_number": 1, "customer_id": 1, "order_date": dt.date(2021, 1, 15)},
        # Customer 2 has a purchase dated before the signup record.
        {"order_id": 3, "line_number": 1, "customer_id": 2, "order_date": dt.date(2021, 1, 18)},
        # Unknown and missing customers drop out.
        {"order_id": 4, "line_number": 1, "customer_id": 99, "order_date": dt.date(2021, 1, 1)},
        {"order_id": 5, "line_number": 1, "customer_id": None, "order_date": dt.date(2021, 1, 1)},
    ])
    got = {r.signup_month: (r.customers, r.buyers, r.activation_rate, r.avg_days_to_first_purchase)
           for r in rfm.customer_activation(customers, purchases).collect()}
    assert got["2021-01"][:3] == (3, 2, pytest.approx(2 / 3))
    assert got["2021-01"][3] == pytest.approx((10 + -2) / 2)
    assert got["2021-02"] == (1, 0, 0.0, None)
    assert set(got) == {"2021-01", "2021-02"}


def test_refunds_by_country(spark):
    customers = make(spark, "rfm_customers", [
        {"customer_id": 1, "country": "FR", "signup_date": dt.date(2020, 1, 1)},
        {"customer_id": 2, "country": "FR", "signup_date": dt.date(2020, 1, 1)},
        {"customer_id": 3, "country": "DE", "signup_date": dt.date(2020, 1, 1)},
    ])
    d = dt.date(2021, 3, 1)
    purchases = make(spark, "rfm_purchases", [
        {"order_id": 1, "line_number": 1, "customer_id": 1, "order_date": d, "sales": Decimal("100.00")},
        # An exact repeat of a line counts once.
        {"order_id": 1, "line_number": 1, "customer_id": 1, "order_date": d, "sales": Decimal("100.00")},
        {"order_id": 1, "line_number": 2, "customer_id": 1, "order_date": d, "sales": Decimal("-25.00")},
        {"order_id": 2, "line_number": 1, "customer_id": 2, "order_date": d, "sales": None},
        {"order_id": 3, "line_number": 1, "customer_id": 2, "order_date": dt.date(2022, 1, 1),
         "sales": Decimal("-5.00")},
        {"order_id": 4, "line_number": 1, "customer_id": 3, "order_date": d, "sales": Decimal("0.00")},
        {"order_id": 5, "line_number": 1, "customer_id": 99, "order_date": d, "sales": Decimal("-9.00")},
    ])
    got = {(r.country, r.year): (r.lines, r.refund_lines, r.gross_sales, r.refunds, r.refund_share)
           for r in rfm.refunds_by_country(customers, purchases).collect()}
    assert got == {
        ("FR", 2021): (3, 1, Decimal("100.00"), Decimal("25.00"), 0.25),
        ("FR", 2022): (1, 1, Decimal("0.00"), Decimal("5.00"), None),
        ("DE", 2021): (1, 0, Decimal("0.00"), Decimal("0.00"), None),
    }


def test_basket_size_by_month(spark):
    items = make(spark, "shop_order_items", [
        # Order 1: two items, one delivered twice; its earliest item is in January.
        {"id": 1, "order_id": 1, "status": "completed", "created_at": ts(2021, 1, 31, 23)},
        {"id": 2, "order_id": 1, "status": "completed", "created_at": ts(2021, 2, 1, 1)},
        {"id": 2, "order_id": 1, "status": "completed", "created_at": ts(2021, 2, 1, 1)},
        # Order 2: one completed item and one returned item.
        {"id": 3, "order_id": 2, "status": "completed", "created_at": ts(2021, 1, 5)},
        {"id": 4, "order_id": 2, "status": "returned", "created_at": ts(2021, 1, 5)},
        {"id": 5, "order_id": 3, "status": "completed", "created_at": ts(2021, 2, 5)},
        # An order with no completed item does not appear.
        {"id": 6, "order_id": 4, "status": "cancelled", "created_at": ts(2021, 3, 5)},
    ])
    got = {r.month_year: (r.orders, r.items, r.items_per_order, r.single_item_orders,
                          r.multi_item_orders)
           for r in ecommerce.basket_size_by_month(items).collect()}
    assert got == {"2021-01": (2, 3, 1.5, 1, 1), "2021-02": (1, 1, 1.0, 1, 0)}


def test_rfm_segment_revenue_share(spark):
    segmented = spark.createDataFrame(
        [(1, "Champions", Decimal("60.00")), (2, "Champions", Decimal("20.00")),
         (3, "Lost", None),
         # A customer whose code has no segment name still counts.
         (4, None, Decimal("20.00"))],
        "customer_id bigint, segment string, m decimal(28,2)",
    )
    got = {r.segment: (r.customers, r.money, r.customer_share, r.money_share)
           for r in rfm.rfm_segment_revenue_share(segmented).collect()}
    assert got == {
        "Champions": (2, Decimal("80.00"), 0.5, 0.8),
        "Lost": (1, None, 0.25, None),
        None: (1, Decimal("20.00"), 0.25, 0.2),
    }


def test_stock_days_to_sell(spark):
    stock = make(spark, "stock_units", [
        {"id": 1, "product_category": "Tops", "created_at": ts(2021, 1, 1),
         "sold_at": ts(2021, 1, 3, 12)},
        {"id": 2, "product_category": "Tops", "created_at": ts(2021, 1, 10),
         "sold_at": ts(2021, 1, 11, 12)},
        {"id": 3, "product_category": "Tops", "created_at": ts(2021, 1, 20), "sold_at": None},
        {"id": 4, "product_category": "Tops", "created_at": ts(2021, 2, 1), "sold_at": None},
        {"id": 5, "product_category": "Socks", "created_at": ts(2021, 1, 31, 23),
         "sold_at": ts(2021, 2, 1, 23)},
    ])
    got = {(r.product_category, r.month_year): (r.units, r.sold_units, r.avg_days_to_sell,
                                                r.sell_through)
           for r in ecommerce.stock_days_to_sell(stock).collect()}
    assert got == {
        ("Tops", "2021-01"): (3, 2, pytest.approx(2.0), pytest.approx(2 / 3)),
        ("Tops", "2021-02"): (1, 0, None, 0.0),
        ("Socks", "2021-01"): (1, 1, pytest.approx(1.0), 1.0),
    }


def test_cohort_basket_size(spark):
    orders = make(spark, "shop_orders", [
        # Buyer 1: cohort January; two orders in January, one in March.
        {"order_id": 1, "user_id": 1, "status": "completed", "created_at": ts(2021, 1, 5), "num_of_item": 1},
        {"order_id": 2, "user_id": 1, "status": "cancelled", "created_at": ts(2021, 1, 25), "num_of_item": 3},
        {"order_id": 3, "user_id": 1, "status": "completed", "created_at": ts(2021, 3, 2), "num_of_item": 4},
        # Buyer 2: cohort January; a February order with no stated item count.
        {"order_id": 4, "user_id": 2, "status": "completed", "created_at": ts(2021, 1, 31), "num_of_item": 0},
        {"order_id": 5, "user_id": 2, "status": "completed", "created_at": ts(2021, 2, 1), "num_of_item": None},
        # Buyer 3 first orders in December; January is their month 2.
        {"order_id": 6, "user_id": 3, "status": "completed", "created_at": ts(2020, 12, 31), "num_of_item": 2},
        {"order_id": 7, "user_id": 3, "status": "completed", "created_at": ts(2021, 1, 1), "num_of_item": 2},
        {"order_id": 8, "user_id": None, "status": "completed", "created_at": ts(2021, 1, 1), "num_of_item": 9},
    ])
    got = {(r.cohort_month, r.month_number): (r.buyers, r.orders, r.items_per_order)
           for r in cohorts.cohort_basket_size(orders).collect()}
    assert got == {
        ("2021-01", 1): (2, 3, pytest.approx(4 / 3)),
        ("2021-01", 2): (1, 1, None),
        ("2021-01", 3): (1, 1, 4.0),
        ("2020-12", 1): (1, 1, 2.0),
        ("2020-12", 2): (1, 1, 2.0),
    }


def test_cohort_category_mix(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "user_id": 1, "status": "cancelled", "created_at": ts(2021, 1, 20)},
        {"order_id": 2, "user_id": 1, "status": "completed", "created_at": ts(2021, 3, 2)},
        {"order_id": 3, "user_id": 2, "status": "completed", "created_at": ts(2021, 3, 5)},
    ])
    products = make(spark, "shop_products", [
        {"id": 10, "category": "Tops"}, {"id": 11, "category": "Tops"}, {"id": 12, "category": "Socks"},
    ])
    items = make(spark, "shop_order_items", [
        # Buyer 1 (cohort January) buys two Tops products in March: one buyer, both prices.
        {"id": 1, "order_id": 2, "user_id": 1, "product_id": 10, "status": "completed",
         "created_at": ts(2021, 3, 2), "sale_price": Decimal("10.00")},
        {"id": 2, "order_id": 2, "user_id": 1, "product_id": 11, "status": "completed",
         "created_at": ts(2021, 3, 2), "sale_price": Decimal("5.00")},
        # A delivered copy of an item counts once.
        {"id": 2, "order_id": 2, "user_id": 1, "product_id": 11, "status": "completed",
         "created_at": ts(2021, 3, 2), "sale_price": Decimal("5.00")},
        # Buyer 2 (cohort March) buys Socks in March; a returned item does not count.
        {"id": 3, "order_id": 3, "user_id": 2, "product_id": 12, "status": "completed",
         "created_at": ts(2021, 3, 5), "sale_price": None},
        {"id": 4, "order_id": 3, "user_id": 2, "product_id": 10, "status": "returned",
         "created_at": ts(2021, 3, 5), "sale_price": Decimal("7.00")},
        # A buyer without any order has no cohort.
        {"id": 5, "order_id": 9, "user_id": 9, "product_id": 10, "status": "completed",
         "created_at": ts(2021, 3, 5), "sale_price": Decimal("99.00")},
    ])
    got = {(r.cohort_month, r.month_number, r.category): (r.buyers, r.revenue)
           for r in cohorts.cohort_category_mix(orders, items, products).collect()}
    assert got == {
        ("2021-01", 3, "Tops"): (1, Decimal("15.00")),
        ("2021-03", 1, "Socks"): (1, None),
    }


def test_cohort_traffic_source_retention(spark):
    users = make(spark, "shop_users", [
        {"id": 1, "traffic_source": "Search", "created_at": ts(2020, 1, 1)},
        {"id": 2, "traffic_source": "Search", "created_at": ts(2020, 1, 1)},
        {"id": 3, "traffic_source": None, "created_at": ts(2020, 1, 1)},
    ])
    orders = make(spark, "shop_orders", [
        # Search, cohort January: both buyers in month 1, one back in month 3 (twice).
        {"order_id": 1, "user_id": 1, "status": "completed", "created_at": ts(2021, 1, 3)},
        {"order_id": 2, "user_id": 2, "status": "cancelled", "created_at": ts(2021, 1, 9)},
        {"order_id": 3, "user_id": 1, "status": "completed", "created_at": ts(2021, 3, 1)},
        {"order_id": 4, "user_id": 1, "status": "completed", "created_at": ts(2021, 3, 2)},
        # A user without a source and a buyer missing from the users table
        # share the NULL source.
        {"order_id": 5, "user_id": 3, "status": "completed", "created_at": ts(2021, 1, 4)},
        {"order_id": 6, "user_id": 9, "status": "completed", "created_at": ts(2021, 1, 5)},
        {"order_id": 7, "user_id": 9, "status": "completed", "created_at": ts(2021, 2, 5)},
        {"order_id": 8, "user_id": None, "status": "completed", "created_at": ts(2021, 2, 5)},
    ])
    got = {(r.traffic_source, r.cohort_month, r.month_number): (r.buyers, r.retention)
           for r in cohorts.cohort_traffic_source_retention(orders, users).collect()}
    assert got == {
        ("Search", "2021-01", 1): (2, 1.0),
        ("Search", "2021-01", 3): (1, 0.5),
        (None, "2021-01", 1): (2, 1.0),
        (None, "2021-01", 2): (1, 0.5),
    }


def test_monthly_buyer_lifecycle_by_country(spark):
    users = make(spark, "shop_users", [
        {"id": 1, "country": "Spain", "created_at": ts(2020, 1, 1)},
        {"id": 2, "country": "Spain", "created_at": ts(2020, 1, 1)},
        {"id": 3, "country": "Japan", "created_at": ts(2020, 1, 1)},
    ])
    months = {1: [1, 2], 2: [2, 4], 3: [1, 3], 9: [2]}
    orders = make(spark, "shop_orders", [
        {"order_id": 10 * u + i, "user_id": u, "status": "completed", "created_at": ts(2021, m, 15)}
        for u, ms in months.items() for i, m in enumerate(ms)
    ])
    got = {(r.country, r.month_year): (r.active_buyers, r.new_buyers, r.retained_buyers,
                                       r.reactivated_buyers, r.churned_buyers)
           for r in ecommerce.monthly_buyer_lifecycle_by_country(orders, users).collect()}
    assert got == {
        ("Spain", "2021-01"): (1, 1, 0, 0, 0),
        ("Spain", "2021-02"): (2, 1, 1, 0, 0),
        ("Spain", "2021-04"): (1, 0, 0, 1, 0),
        ("Japan", "2021-01"): (1, 1, 0, 0, 0),
        ("Japan", "2021-03"): (1, 0, 0, 1, 0),
        # Buyer 9 is missing from the users table.
        (None, "2021-02"): (1, 1, 0, 0, 0),
    }
    # Months with churn but no active buyer of the country give no row
    # (Spain in March, Japan in February and April).


def test_order_status_by_traffic_source(spark):
    users = make(spark, "shop_users", [
        {"id": 1, "traffic_source": "Email", "created_at": ts(2020, 1, 1)},
        {"id": 2, "traffic_source": "Email", "created_at": ts(2020, 1, 1)},
        {"id": 3, "traffic_source": "Search", "created_at": ts(2020, 1, 1)},
    ])
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "user_id": 1, "status": "completed", "created_at": ts(2021, 1, 1)},
        {"order_id": 2, "user_id": 1, "status": "completed", "created_at": ts(2021, 1, 2)},
        {"order_id": 3, "user_id": 2, "status": "cancelled", "created_at": ts(2021, 1, 3)},
        {"order_id": 4, "user_id": 2, "status": "completed", "created_at": ts(2021, 1, 4)},
        {"order_id": 5, "user_id": 3, "status": "returned", "created_at": ts(2021, 1, 5)},
        # A user missing from the users table, and an order without a user.
        {"order_id": 6, "user_id": 9, "status": "completed", "created_at": ts(2021, 1, 6)},
        {"order_id": 7, "user_id": None, "status": "completed", "created_at": ts(2021, 1, 7)},
    ])
    got = {(r.traffic_source, r.status): (r.orders, r.share)
           for r in ecommerce.order_status_by_traffic_source(users, orders).collect()}
    assert got == {
        ("Email", "completed"): (3, 0.75), ("Email", "cancelled"): (1, 0.25),
        ("Search", "returned"): (1, 1.0), (None, "completed"): (1, 1.0),
    }
