"""RFM (recency, frequency, monetary) scoring, segments and clusters.

Metrics are computed in two aggregation levels: first per (customer, order),
which spreads a customer with very many orders across tasks, then per
customer, where map-side partial aggregation collapses each task's rows of a
hot customer before the shuffle.  Exact quintiles use the distributed
``global_ntile``; ``approx_rfm_scores`` replaces them by approximate quantile
cut points for very large customer tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import days_since
from ..operators.ranking import global_dense_rank, global_ntile, global_positions, grouped_ntile
from ..session import checkpoint_root

DEFAULT_AS_OF = "2024-01-01"


def rfm_metrics(
    customers: DataFrame, purchases: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """r, f, m per customer present in both tables.

    r is the days from the latest order date to ``as_of``, f the number of
    distinct orders, m the sum of sales over all purchase rows (repeated rows
    count again, NULL sales skipped).  Purchases with a NULL or unknown
    customer and customers without purchases drop out.
    """
    per_order = (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.max("order_date").alias("last_date"), F.sum("sales").alias("sales"))
    )
    per_customer = per_order.groupBy("customer_id").agg(
        days_since(F.max("last_date"), as_of).cast("int").alias("r"),
        F.count("order_id").alias("f"),
        F.sum("sales").cast("decimal(28,2)").alias("m"),
    )
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull())
    return per_customer.join(known, "customer_id", "left_semi")


def rfm_scores_from_metrics(metrics: DataFrame, n: int = 5) -> DataFrame:
    """Exact NTILE(n) scores of r (descending), f and m (ascending), 5 best.

    Ties are broken by customer id, so equal metrics may get different
    scores; NULL m sorts largest.  ``rfm_score`` joins the digits in R, F, M
    order (so ``n`` must be at most 9).
    """
    if not 1 <= n <= 9:
        raise ValueError("n must be between 1 and 9 for one-digit scores")
    tie = F.col("customer_id").asc()
    scored = global_ntile(metrics, n, [F.col("r").desc_nulls_first(), tie], "r_score")
    scored = global_ntile(scored, n, [F.col("f").asc_nulls_last(), tie], "f_score")
    scored = global_ntile(scored, n, [F.col("m").asc_nulls_last(), tie], "m_score")
    return scored.withColumn("rfm_score", _code("r_score", "f_score", "m_score"))


def _code(r: str, f: str, m: str):
    return F.concat(F.col(r).cast("string"), F.col(f).cast("string"), F.col(m).cast("string"))


def rfm_scores(customers: DataFrame, purchases: DataFrame, as_of: str = DEFAULT_AS_OF,
               n: int = 5) -> DataFrame:
    """customer_id, r_score, f_score, m_score, rfm_score."""
    return rfm_scores_from_metrics(rfm_metrics(customers, purchases, as_of), n).select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_score"
    )


def matchable_codes(segment_codes: DataFrame, n: int = 5) -> DataFrame:
    """The rows of the code table whose code can equal a score code.

    Score codes are three digits 1..n, so at most n³ distinct codes can match;
    the other rows are dropped before the join.  The lookup is not hinted:
    the planner broadcasts it while it stays under the broadcast threshold
    (as a code table of unique codes does) and shuffles it otherwise.
    """
    return segment_codes.filter(F.col("scores").rlike(f"^[1-{n}]{{3}}$"))


def rfm_segment_counts(scores: DataFrame, segment_codes: DataFrame, n: int = 5) -> DataFrame:
    """Customers per named segment, smallest first; unmapped codes drop out."""
    codes = matchable_codes(segment_codes, n).select("scores", "segment")
    return (
        scores.join(codes, scores["rfm_score"] == codes["scores"])
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("customers", "segment")
    )


def rfm_best_customers(scores: DataFrame) -> DataFrame:
    """Every customer tied at the highest code, compared as a number (511 > 455)."""
    numeric = scores.select("customer_id", F.col("rfm_score").cast("bigint").alias("numeric_score"))
    top = numeric.agg(F.max("numeric_score").alias("m")).first()["m"]
    return numeric.filter(F.col("numeric_score") == F.lit(top))


def rfm_customer_ranking(scores: DataFrame) -> DataFrame:
    """All scored customers by code as a number, best first; equal codes share a rank.

    Ranks have no gaps, and those with rank 1 are ``rfm_best_customers``.
    """
    numeric = scores.select("customer_id", F.col("rfm_score").cast("bigint").alias("numeric_score"))
    return global_dense_rank(numeric, "numeric_score").orderBy(F.desc("numeric_score"))


def rfm_customer_segments(
    customers: DataFrame,
    purchases: DataFrame,
    segment_codes: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    n: int = 5,
) -> DataFrame:
    """The scored customer table: metrics, scores, code, segment name (NULL if unmapped)."""
    scored = rfm_scores_from_metrics(rfm_metrics(customers, purchases, as_of), n)
    codes = matchable_codes(segment_codes, n).select(F.col("scores").alias("rfm_score"), "segment")
    names = customers.select("customer_id", "customer_name", "country")
    return (
        scored.join(codes, "rfm_score", "left")
        .join(names, "customer_id")
        .select(
            "customer_id", "customer_name", "country", "r", "f", "m",
            "r_score", "f_score", "m_score", "rfm_score", "segment",
        )
    )


def rfm_segment_by_country(segmented: DataFrame) -> DataFrame:
    """Mapped customers per (country, segment) and their share of the country."""
    counts = (
        segmented.filter(F.col("segment").isNotNull())
        .groupBy("country", "segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    totals = counts.groupBy(F.col("country").alias("_c")).agg(
        F.sum("customers").alias("_country_total")
    )
    return counts.join(totals, F.col("country").eqNullSafe(F.col("_c"))).select(
        "country", "segment", "customers",
        (F.col("customers") / F.col("_country_total")).cast("double").alias("share"),
    )


def rfm_segment_profile(segmented: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and money per mapped segment.

    Describes what each segment holds: a segment of recent, frequent, big
    spenders shows small ``avg_r`` and large ``avg_f`` and ``avg_m``.  NULL
    money is left out of ``avg_m``; customers whose code has no segment name
    are left out.  One row per segment, so the result is as small as the code
    table however many customers there are.
    """
    return (
        segmented.filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("r").cast("double").alias("avg_r"),
            F.avg("f").cast("double").alias("avg_f"),
            F.avg("m").cast("double").alias("avg_m"),
        )
    )


def rfm_segment_revenue_share(segmented: DataFrame) -> DataFrame:
    """Customers and money per segment, with each segment's share of both.

    Every scored customer counts, so the shares add up to one: customers
    whose code has no segment name form the NULL segment.  Money is the sum
    of ``m`` (NULL money left out).  One row per segment; the totals are
    windows over those rows only.
    """
    per_segment = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("m").cast("decimal(28,2)").alias("money"),
    )
    everyone = Window.partitionBy()
    return per_segment.select(
        "segment", "customers", "money",
        (F.col("customers") / F.sum("customers").over(everyone)).cast("double")
        .alias("customer_share"),
        F.try_divide(F.col("money").cast("double"), F.sum("money").over(everyone).cast("double"))
        .alias("money_share"),
    )


def approx_rfm_scores(
    metrics: DataFrame, n: int = 5, accuracy: int = 10000
) -> DataFrame:
    """Scores from approximate quantile cut points (equal metrics score equally).

    A score is 1 plus the number of the n−1 cut points that the value
    exceeds; recency is reversed so that recent is best.  NULL m counts as
    largest.  ``accuracy`` bounds the rank error of each cut at
    customers / accuracy.
    """
    ps = [i / n for i in range(1, n)]
    cuts = metrics.agg(
        F.percentile_approx(F.col("r").cast("double"), ps, accuracy).alias("rc"),
        F.percentile_approx(F.col("f").cast("double"), ps, accuracy).alias("fc"),
        F.percentile_approx(F.col("m").cast("double"), ps, accuracy).alias("mc"),
    ).first()

    def score(col: str, cut_values) -> Column:
        v = F.col(col).cast("double")
        above = sum((F.when(v > F.lit(c), 1).otherwise(0) for c in cut_values), F.lit(0))
        return (F.lit(1) + above).cast("int")

    r_score = (F.lit(n + 1) - score("r", cuts["rc"])).cast("int")
    m_score = F.when(F.col("m").isNull(), F.lit(n)).otherwise(score("m", cuts["mc"]))
    out = metrics.select(
        "customer_id",
        r_score.alias("r_score"),
        score("f", cuts["fc"]).alias("f_score"),
        m_score.cast("int").alias("m_score"),
    )
    return out.withColumn("rfm_score", _code("r_score", "f_score", "m_score"))


def rfm_segment_transitions(
    customers: DataFrame,
    purchases: DataFrame,
    segment_codes: DataFrame,
    earlier: str = "2023-07-01",
    later: str = DEFAULT_AS_OF,
    n: int = 5,
) -> DataFrame:
    """Customers per (segment at ``earlier``, segment at ``later``).

    Each snapshot scores the customers with purchases dated before its date,
    with recency counted to that date.  A customer without purchases before
    ``earlier`` has a NULL ``from_segment``; unmapped codes give NULL too.
    """
    def snapshot(as_of: str, name: str) -> DataFrame:
        seen = purchases.filter(F.col("order_date") < F.lit(as_of).cast("date"))
        scored = rfm_scores_from_metrics(rfm_metrics(customers, seen, as_of), n)
        codes = matchable_codes(segment_codes, n).select(
            F.col("scores").alias("rfm_score"), "segment"
        )
        return scored.join(codes, "rfm_score", "left").select(
            "customer_id", F.col("segment").alias(name)
        )

    before, after = snapshot(earlier, "from_segment"), snapshot(later, "to_segment")
    return (
        after.join(before, "customer_id", "left")
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_activation(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customers per signup month, the share who ever bought and how soon.

    A customer's first purchase is the earliest ``order_date`` of any of
    their purchase lines; purchases naming no or an unknown customer drop
    out.  Purchases are reduced to one row per customer (map-side, so a
    customer with very many lines is collapsed) before they meet the
    customers, so the join pairs one row per customer on each side.
    ``avg_days_to_first_purchase`` averages the days from signup to the
    first purchase over the month's buyers (negative when a purchase
    predates the signup record; NULL without buyers).
    """
    first = (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("_first"))
    )
    days = F.datediff(F.col("_first"), F.col("signup_date"))
    return (
        customers.select("customer_id", "signup_date")
        .join(first, "customer_id", "left")
        .groupBy(F.date_format("signup_date", "yyyy-MM").alias("signup_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("_first").alias("buyers"),
            F.avg(days).alias("avg_days_to_first_purchase"),
        )
        .withColumn("activation_rate", (F.col("buyers") / F.col("customers")).cast("double"))
        .select("signup_month", "customers", "buyers", "activation_rate",
                "avg_days_to_first_purchase")
    )


def refunds_by_country(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase lines, refund lines, gross sales and refunds per country and year.

    Exact repeats of a purchase line (same order and line number) count
    once.  A refund is a line with negative sales; ``refunds`` is their
    absolute total and ``refund_share`` refunds over gross (positive) sales,
    NULL when gross sales are zero.  Lines are reduced to one row per (customer,
    year) before they meet the customers, whose country they take; lines of
    no or an unknown customer drop out.
    """
    sales = F.col("sales")
    per_customer_year = (
        purchases.filter(F.col("customer_id").isNotNull())
        .dropDuplicates(["order_id", "line_number"])
        .groupBy("customer_id", F.year("order_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_if(sales < 0).alias("_refund_lines"),
            F.sum(F.when(sales > 0, sales)).alias("_gross"),
            F.sum(F.when(sales < 0, -sales)).alias("_refunds"),
        )
    )
    per_country = (
        per_customer_year.join(customers.select("customer_id", "country"), "customer_id")
        .groupBy("country", "year")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.sum("_refund_lines").cast("bigint").alias("refund_lines"),
            F.coalesce(F.sum("_gross"), F.lit(0)).cast("decimal(28,2)").alias("gross_sales"),
            F.coalesce(F.sum("_refunds"), F.lit(0)).cast("decimal(28,2)").alias("refunds"),
        )
    )
    return per_country.withColumn(
        "refund_share",
        F.try_divide(F.col("refunds").cast("double"),
                     F.when(F.col("gross_sales") > 0, F.col("gross_sales").cast("double"))),
    )


def monthly_metrics(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """What ``rfm_metrics`` of every customer rest on at the start of every month.

    Each snapshot knows only the purchases before its day.  The first follows the
    month of the earliest purchase and the last that of the latest.  Purchases are
    summed per customer and month once, and running totals give all snapshots.

    A customer has one row for all snapshots from ``since`` to ``until`` that know
    the same purchases: ``last`` is the latest order date, from which recency counts.
    """
    checkpoint_root(purchases.sparkSession)
    known = purchases.join(
        customers.select("customer_id").filter(F.col("customer_id").isNotNull()), "customer_id", "left_semi"
    ).select("customer_id", "order_id", "order_date", "sales")
    # An order counts from its first day on, also if its lines are spread over months.
    orders = known.filter(F.col("order_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date")
    )
    changes = known.select("customer_id", "order_date", "sales", F.lit(0).alias("orders")).unionByName(
        orders.select("customer_id", "order_date", F.lit(None).cast("decimal(18,2)").alias("sales"), F.lit(1).alias("orders"))
    )
    monthly = (
        changes.filter(F.col("order_date").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.max("order_date").alias("last"), F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
        .checkpoint()
    )
    latest = F.add_months(F.lit(monthly.agg(F.max("month")).first()[0]).cast("date"), 1)
    # A customer has at most one row per month here.
    history = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.lead("month").over(history), latest)
    return monthly.select(
        "customer_id", F.add_months("month", 1).alias("since"), until.alias("until"), "last",
        F.sum("orders").over(history).alias("f"),
        F.sum("sales").over(history).cast("decimal(28,2)").alias("m"),
    )


def rfm_segment_history(
    customers: DataFrame, purchases: DataFrame, segment_codes: DataFrame, n: int = 5
) -> DataFrame:
    """The periods each customer spent in each segment, from scores at every month start.

    A period runs from the first snapshot with the segment to the one that shows
    the next, or has no end yet.  Codes without a segment name form NULL periods.
    A customer's periods leave no gap, and those without an end hold the segments
    of ``rfm_customer_segments`` at the last snapshot.

    Metrics change only after a purchase, so they are put in order before they are
    repeated for each snapshot: customers keep that order in all snapshots they share.
    """
    metrics = monthly_metrics(customers, purchases)
    # The earlier the last purchase, the larger the recency at any snapshot.
    for metric, place in (("m", "m_place"), ("f", "f_place"), ("last", "r_place")):
        order = [F.col(metric).asc_nulls_last(), "customer_id", "since"]
        metrics = global_positions(metrics, order, place)[0].drop(metric, "_total")
    scored = metrics.checkpoint().select(
        "customer_id", "r_place", "f_place", "m_place",
        F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("snapshot"),
    )
    scored = grouped_ntile(
        scored, n, "snapshot", {"r_score": "r_place", "f_score": "f_place", "m_score": "m_place"}
    )
    codes = matchable_codes(segment_codes, n).select("scores", "segment")
    history = Window.partitionBy("customer_id").orderBy("snapshot")
    changed = (F.col("_nth") == 1) | ~F.col("segment").eqNullSafe(F.col("_before"))
    return (
        scored.select("customer_id", "snapshot", _code("r_score", "f_score", "m_score").alias("scores"))
        .join(codes, "scores", "left")
        .withColumns({"_before": F.lag("segment").over(history), "_nth": F.row_number().over(history)})
        .filter(changed)
        .select("customer_id", F.col("snapshot").alias("valid_from"),
                F.lead("snapshot").over(history).alias("valid_to"), "segment")
    )
