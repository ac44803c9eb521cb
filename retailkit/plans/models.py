"""Predictive jobs: repeat-purchase propensity, return risk, clusters and forecasts.

Features are built with grouped aggregates over the fact tables (distributed,
map-side combined); learners are Spark ML estimators, which train on the
executors.  Propensity models learn out of time: features up to a cutoff one
quarter earlier and labels from the quarter after it, then score features up
to the real cutoff.  Forecasts fit closed-form least squares through grouped
sums, so a per-product trend is one aggregate over all products at once.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start
from ..session import checkpoint_root
from .ecommerce import distinct_items
from .rfm import rfm_metrics


def _shift(date: str, months: int) -> str:
    """``date`` some months later; the last day of the month where the day is missing."""
    d = dt.date.fromisoformat(date)
    m = d.month - 1 + months
    year, month = d.year + m // 12, m % 12 + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1])).isoformat()


def _fit_score(train: DataFrame, score: DataFrame, numeric: list[str], categorical: list[str],
               key: str, reg: float = 0.01) -> DataFrame:
    """Logistic regression on standardised numeric and one-hot categorical features."""
    stages = []
    cat_vecs = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_vec", handleInvalid="keep"))
        cat_vecs.append(f"{c}_vec")
    stages += [
        VectorAssembler(inputCols=numeric, outputCol="_num", handleInvalid="keep"),
        StandardScaler(inputCol="_num", outputCol="_num_std", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_num_std", *cat_vecs], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(score).select(
        key, vector_to_array("probability")[1].cast("double").alias("probability")
    )


def _stacked(labelled, cutoff: str, windows: int) -> DataFrame:
    """Training rows from ``windows`` quarters before ``cutoff``, stacked.

    ``labelled(start, end)`` gives features before ``start`` with label 1 for
    activity in [start, end); unlabelled rows become 0.
    """
    frames = [
        labelled(_shift(cutoff, -3 * i), _shift(cutoff, -3 * (i - 1))).fillna({"label": 0.0})
        for i in range(1, windows + 1)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# RFM customers -------------------------------------------------------------

def _purchase_features(purchases: DataFrame, customers: DataFrame, cutoff: str) -> DataFrame:
    """Per customer: behaviour strictly before ``cutoff`` (known customers only)."""
    before = purchases.filter(
        F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(cutoff).cast("date"))
    )
    per_order = before.groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("d"), F.sum("sales").alias("s")
    )
    c = F.lit(cutoff).cast("date")
    feats = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.datediff(c, F.max("d")).alias("recency"),
        F.datediff(c, F.min("d")).alias("tenure"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("double").alias("spend"),
        F.count_if(F.col("d") >= F.date_sub(c, 365)).alias("orders_last_year"),
        F.count_if(F.col("d") >= F.date_sub(c, 91)).alias("orders_last_quarter"),
    )
    info = customers.select(
        "customer_id", F.coalesce("country", F.lit("unknown")).alias("country")
    )
    return feats.join(info, "customer_id").withColumns(
        {
            "log_orders": F.log1p("orders"),
            "log_spend": F.log1p(F.greatest(F.col("spend"), F.lit(0.0))),
            "rate": F.col("orders") / (F.col("tenure") + 30),
        }
    )


def _bought_between(purchases: DataFrame, start: str, end: str | None) -> DataFrame:
    cond = F.col("order_date") >= F.lit(start).cast("date")
    if end:
        cond = cond & (F.col("order_date") < F.lit(end).cast("date"))
    return purchases.filter(cond & F.col("customer_id").isNotNull()).select(
        "customer_id"
    ).distinct().withColumn("label", F.lit(1.0))


_RFM_NUMERIC = ["log_orders", "recency", "tenure", "log_spend", "orders_last_year",
                "orders_last_quarter", "rate"]


def repeat_purchase_propensity(customers: DataFrame, purchases: DataFrame,
                               cutoff: str = "2023-10-01", windows: int = 1) -> DataFrame:
    """Chance that each customer buys on or after ``cutoff``, from earlier purchases.

    Trained out of time on ``windows`` earlier quarters (features before each
    quarter, label: a purchase within it), then applied to features before
    ``cutoff``.  One quarter is the default: on the given tables, more
    quarters did not rank better (the older the quarter, the more behaviour
    has drifted).
    """
    train = _stacked(
        lambda cut, end: _purchase_features(purchases, customers, cut).join(
            _bought_between(purchases, cut, end), "customer_id", "left"
        ),
        cutoff, windows,
    )
    score = _purchase_features(purchases, customers, cutoff)
    return _fit_score(train, score, _RFM_NUMERIC, ["country"], "customer_id")


def customer_lifetime_value_forecast(customers: DataFrame, purchases: DataFrame,
                                     as_of: str = "2024-01-01", horizon_days: int = 365
                                     ) -> DataFrame:
    """Expected spend per customer over the next ``horizon_days``.

    Expected orders = the customer's order rate over their active span times
    the horizon, scaled by the chance they are still active (decaying with
    the time since their last order relative to their usual gap); expected
    spend = expected orders × their mean order value.
    """
    feats = _purchase_features(purchases, customers, as_of)
    gap = (F.col("tenure") + 30) / F.col("orders")
    alive = F.exp(-F.col("recency") / (gap * 2))
    expected_orders = F.col("orders") / (F.col("tenure") + 30) * horizon_days * alive
    aov = F.col("spend") / F.col("orders")
    return feats.select(
        "customer_id", "orders", F.round(aov, 2).alias("avg_order_value"),
        F.round(alive, 4).alias("p_active"),
        F.round(expected_orders, 3).alias("expected_orders"),
        F.round(F.greatest(expected_orders * aov, F.lit(0.0)), 2).alias("expected_spend"),
    )


def rfm_kmeans_clusters(customers: DataFrame, purchases: DataFrame, k: int = 4,
                        as_of: str = "2024-01-01", seed: int = 7) -> DataFrame:
    """Cluster customers on standardised recency, log frequency and log money (k-means)."""
    checkpoint_root(customers.sparkSession)
    metrics = rfm_metrics(customers, purchases, as_of).select(
        "customer_id", "r", "f", "m",
        F.col("r").cast("double").alias("_r"),
        F.log1p(F.col("f").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.coalesce(F.col("m").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("_m"),
    ).checkpoint()  # scaling, clustering and scoring each read them
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50),
    ])
    model = pipeline.fit(metrics)
    return model.transform(metrics).select("customer_id", "r", "f", "m", "cluster")


# Shop users ----------------------------------------------------------------

def _shop_features(users: DataFrame, orders: DataFrame, items: DataFrame, cutoff: str
                   ) -> DataFrame:
    c = F.lit(cutoff).cast("timestamp_ntz")
    before = orders.filter(F.col("user_id").isNotNull() & (F.col("created_at") < c))
    per_user = before.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.datediff(c, F.max("created_at")).alias("recency"),
        F.datediff(c, F.min("created_at")).alias("tenure"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "returned").alias("returned"),
        F.count_if(F.col("created_at") >= c - F.make_dt_interval(F.lit(91))).alias("recent_orders"),
    )
    spend = (
        distinct_items(items.filter(F.col("created_at") < c))
        .groupBy("user_id").agg(
            F.coalesce(F.sum("sale_price"), F.lit(0)).cast("double").alias("spend"),
            F.count(F.lit(1)).alias("items"),
        )
    )
    people = users.select(
        F.col("id").alias("user_id"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        F.coalesce("traffic_source", F.lit("unknown")).alias("traffic_source"),
        F.coalesce(F.col("age").cast("double"), F.lit(40.0)).alias("age"),
    )
    return (
        per_user.join(spend, "user_id", "left").fillna({"spend": 0.0, "items": 0})
        .join(people, "user_id", "left")
        .fillna({"gender": "unknown", "traffic_source": "unknown", "age": 40.0})
        .withColumns({
            "log_orders": F.log1p("orders"),
            "log_spend": F.log1p("spend"),
            "rate": F.col("orders") / (F.col("tenure") + 30),
        })
    )


_SHOP_NUMERIC = ["log_orders", "recency", "tenure", "cancelled", "returned", "recent_orders",
                 "log_spend", "items", "age", "rate"]


def shop_user_repeat_propensity(users: DataFrame, orders: DataFrame, items: DataFrame,
                                cutoff: str = "2022-10-01", windows: int = 1) -> DataFrame:
    """Chance that each buyer orders on or after ``cutoff``, learned out of time
    on ``windows`` earlier quarters."""
    def labelled(cut: str, end: str) -> DataFrame:
        labels = (
            orders.filter(
                F.col("user_id").isNotNull()
                & (F.col("created_at") >= F.lit(cut).cast("timestamp_ntz"))
                & (F.col("created_at") < F.lit(end).cast("timestamp_ntz"))
            ).select("user_id").distinct().withColumn("label", F.lit(1.0))
        )
        return _shop_features(users, orders, items, cut).join(labels, "user_id", "left")

    train = _stacked(labelled, cutoff, windows)
    score = _shop_features(users, orders, items, cutoff)
    return _fit_score(train, score, _SHOP_NUMERIC, ["gender", "traffic_source"], "user_id")


def buyer_history(sold: DataFrame, cutoff: str) -> DataFrame:
    """What was known of each buyer at the start of every month they bought in.

    From ``sold(user_id, created_at, returned_at, label)``: ``known_items`` and
    ``known_returns`` count the sales and the returns of earlier months, before
    ``cutoff``.  Rows are summed per buyer and month first, so the running
    totals cover months, however many items a buyer has.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    events = F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("sale"), F.lit(0).alias("back")),
        F.struct(
            F.when(F.col("label") == 1, F.col("returned_at")).alias("at"),
            F.lit(0).alias("sale"), F.lit(1).alias("back"),
        ),
    )
    monthly = (
        sold.filter(F.col("user_id").isNotNull())
        .select("user_id", F.explode(events).alias("e"))
        .select("user_id", "e.*")
        .filter(F.col("at").isNotNull())
        .groupBy("user_id", month_start("at").alias("sold_month"))
        .agg(*[F.sum(F.when(F.col("at") < end, F.col(c)).otherwise(0)).alias(c) for c in ("sale", "back")])
    )
    earlier = Window.partitionBy("user_id").orderBy("sold_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return monthly.select(
        "user_id", "sold_month",
        F.coalesce(F.sum("sale").over(earlier), F.lit(0)).alias("known_items"),
        F.coalesce(F.sum("back").over(earlier), F.lit(0)).alias("known_returns"),
    )


def item_return_risk(items: DataFrame, products: DataFrame, users: DataFrame,
                     cutoff: str = "2022-07-01") -> DataFrame:
    """Chance that each sold item is returned.

    Learned from items created before ``cutoff`` (status 'returned' is the
    label); every item is scored.  Features: price, its ratio to the retail
    price, category and department, buyer age and gender, and the share of the
    buyer's items that had come back before the month of the sale.
    """
    sold = distinct_items(items).select(
        "id", "user_id", "product_id", "created_at", "returned_at", "sale_price",
        month_start("created_at").alias("sold_month"),
        (F.col("status") == "returned").cast("double").alias("label"),
    )
    prod = products.select(
        F.col("id").alias("product_id"), "category", "department", "retail_price"
    )
    people = users.select(
        F.col("id").alias("user_id"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        F.coalesce(F.col("age").cast("double"), F.lit(40.0)).alias("age"),
    )

    def known(count: str):
        return F.coalesce(F.col(count), F.lit(0))

    feats = (
        sold.join(prod, "product_id", "left").join(people, "user_id", "left")
        .join(buyer_history(sold, cutoff), ["user_id", "sold_month"], "left")
        .select(
            "id", "label", "created_at",
            F.coalesce(F.col("sale_price").cast("double"), F.lit(0.0)).alias("price"),
            F.coalesce(
                F.try_divide(F.col("sale_price").cast("double"), F.col("retail_price").cast("double")),
                F.lit(1.0),
            ).alias("price_ratio"),
            F.coalesce("category", F.lit("unknown")).alias("category"),
            F.coalesce("department", F.lit("unknown")).alias("department"),
            F.coalesce("gender", F.lit("unknown")).alias("gender"),
            F.coalesce("age", F.lit(40.0)).alias("age"),
            ((known("known_returns") + 0.1) / (known("known_items") + 1.0)).alias("prior_return_share"),
        )
    )
    train = feats.filter(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return _fit_score(
        train, feats, ["price", "price_ratio", "age", "prior_return_share"],
        ["category", "department", "gender"], "id",
    )


# Forecasts -----------------------------------------------------------------

def _trend_fit(series: DataFrame, keys: list[str], t: str, y: str) -> DataFrame:
    """Per group: least-squares slope and intercept of ``y`` on ``t`` (grouped sums)."""
    n, sx, sy = F.count(F.lit(1)), F.sum(t), F.sum(y)
    sxx, sxy = F.sum(F.col(t) * F.col(t)), F.sum(F.col(t) * F.col(y))
    fit = series.groupBy(*keys).agg(
        n.alias("_n"), sx.alias("_sx"), sy.alias("_sy"), sxx.alias("_sxx"), sxy.alias("_sxy"),
        F.max(t).alias("_t_last"),
    )
    den = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(den != 0, (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / den)
    slope = F.coalesce(slope, F.lit(0.0))
    return fit.select(
        *keys, "_n", "_t_last", slope.alias("slope"),
        ((F.col("_sy") - slope * F.col("_sx")) / F.col("_n")).alias("intercept"),
    )


def monthly_revenue_forecast(orders: DataFrame, items: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast monthly payment value (tpv) for ``horizon`` months after the data.

    Model: a linear trend over the month number times a calendar-month
    seasonal index (the mean ratio of actual to trend for that month).
    """
    per_order = items.groupBy("order_id").agg(F.sum("sale_price").alias("_p"))
    monthly = (
        per_order.join(orders.select("order_id", "num_of_item", "created_at"), "order_id")
        .groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
        .agg(F.sum(F.col("_p") * F.col("num_of_item")).cast("double").alias("tpv"))
        .withColumn("t", (F.col("year") * 12 + F.col("month") - 1).cast("double"))
    )
    # The whole series is one group: its fit is a single row of constants.
    fit = _trend_fit(monthly, [], "t", "tpv").first()
    intercept, slope = F.lit(fit["intercept"]), F.lit(fit["slope"])
    trend = intercept + slope * F.col("t")
    season = monthly.groupBy("month").agg(
        F.avg(F.when(trend > 0, F.col("tpv") / trend)).alias("season")
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    future = (
        monthly.sparkSession.range(1)
        .select(steps)
        .withColumn("t", F.lit(fit["_t_last"]) + F.col("h"))
        .withColumns({"intercept": intercept, "slope": slope})
    )
    future = future.withColumns({
        "year": F.floor(F.col("t") / 12).cast("int"),
        "month": (F.col("t") % 12 + 1).cast("int"),
    })
    return future.join(season, "month", "left").select(
        "year", "month", "h",
        F.round(
            F.greatest(
                (F.col("intercept") + F.col("slope") * F.col("t")) * F.coalesce("season", F.lit(1.0)),
                F.lit(0.0),
            ),
            2,
        ).alias("tpv_forecast"),
    ).orderBy("year", "month")


def product_demand_forecast(items: DataFrame, stock: DataFrame) -> DataFrame:
    """Next month's units sold per product and the stock to order.

    One row for every product that was sold or stocked.  Units are item rows
    per product and month (all statuses, repeats of an id once).  The forecast
    is a per-product linear trend over all months of the data, months without
    sales counting as 0, floored at 0; ``to_order`` is the forecast minus units
    on hand.
    """
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    first_t, last_t = items.agg(F.min(month), F.max(month)).first()
    if last_t is None:  # nothing sold yet: there is no next month to name
        first_t = last_t = 0
    # Every product has the same months, so the sums over them are constants and
    # a product adds only its number of units and the sum of their months.
    n = last_t - first_t + 1
    sum_t, sum_tt = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    sold = distinct_items(items).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("double").alias("_units"),
        F.sum(month - F.lit(first_t)).cast("double").alias("_months"),
    )
    spread = n * sum_tt - sum_t**2
    slope = (n * F.col("_months") - sum_t * F.col("_units")) / spread if spread else F.lit(0.0)
    trend = (F.col("_units") - slope * sum_t) / n + slope * n
    forecast = sold.select(
        "product_id", F.round(F.greatest(trend, F.lit(0.0)), 2).alias("forecast_units")
    )
    on_hand = stock.groupBy("product_id").agg(F.count_if(F.col("sold_at").isNull()).alias("on_hand"))
    nxt = last_t + 1
    known = forecast.join(on_hand, "product_id", "full").withColumn(
        "forecast_units", F.coalesce("forecast_units", F.lit(0.0))
    )
    return known.select(
        "product_id",
        F.lit(f"{nxt // 12:04d}-{nxt % 12 + 1:02d}").alias("month_year"),
        "forecast_units",
        F.coalesce("on_hand", F.lit(0)).alias("on_hand"),
        F.greatest(F.ceil(F.col("forecast_units")) - F.coalesce("on_hand", F.lit(0)), F.lit(0))
        .cast("bigint").alias("to_order"),
    )
