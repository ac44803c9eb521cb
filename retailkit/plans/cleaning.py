"""Cleaning raw order lines into the typed, enriched clean sales table.

Raw order lines arrive as 21 text columns.  The steps are:

1. type the numeric and date columns (lenient: bad text becomes NULL, or
   strict: the first bad value stops the job),
2. audit NULL or blank required fields on the raw text,
3. split the contact name into first and last name,
4. derive quarter, month and year of the order date,
5. detect quantity outliers with box-plot fences (or z-scores) and either
   replace them by the mean quantity or delete them,
6. keep rows whose 21 original columns are all present.

Statistics of step 5 are whole-table aggregates taken before incomplete rows
are dropped.  They are computed in one aggregate that reads only the quantity
column, and reach the row-level pass as constants, so that pass is a single
scan with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    is_null_or_blank,
    parse_decimal,
    parse_month_day_year,
    parse_whole_number,
    split_field,
)
from ..operators.stats import approx_percentiles, exact_percentiles, iqr_fences, mean_and_stddev
from ..operators.table_ops import alter_column_types, delete_where, filter_not_null, update_where
from ..sources.tables import RAW_ORDER_LINE_COLUMNS

# Fields that must be present before a line can be typed.
REQUIRED_FIELDS = [
    "ordernumber", "quantityordered", "priceeach", "orderlinenumber", "sales", "orderdate",
]
# Columns typed from text, with the type each becomes.
TYPED_COLUMNS = {
    "ordernumber": "bigint",
    "quantityordered": "decimal(18,6)",
    "priceeach": "decimal(18,2)",
    "orderlinenumber": "bigint",
    "sales": "decimal(18,2)",
    "orderdate": "timestamp_ntz",
    "msrp": "decimal(18,2)",
}
QUANTITY = "quantityordered"


def typed_value(name: str, c: Column | None = None, strict: bool = False) -> Column:
    """The typed value of one raw column (lenient or strict)."""
    c = F.col(name) if c is None else c
    kind = TYPED_COLUMNS[name]
    if kind == "timestamp_ntz":
        parsed = parse_month_day_year(c)
        if strict:
            return F.when(
                c.isNull() | parsed.isNotNull(), parsed
            ).otherwise(F.raise_error(F.concat(F.lit(f"bad {name}: "), c)).cast("timestamp_ntz"))
        return parsed
    if kind == "bigint":
        parsed = parse_whole_number(c)
    else:
        precision, scale = kind[len("decimal("):-1].split(",")
        parsed = parse_decimal(c, int(precision), int(scale))
    if strict:
        return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"bad {name}: '"), c, F.lit("'"))).cast(kind)
        )
    return parsed


def cast_sales_types(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Type the raw order lines, keeping every row and the column order.

    Numbers are trimmed of spaces and read as decimals (whole numbers for
    order and line numbers); the order date is read as ``M/d/yyyy H:mm``.
    Lenient typing turns empty, malformed or impossible text into NULL;
    ``strict=True`` raises an error at the first such value instead.
    """
    return alter_column_types(raw, {c: typed_value(c, strict=strict) for c in TYPED_COLUMNS})


def null_blank_audit(raw: DataFrame, cols: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """One row per raw line and failing column, for NULL or exactly '' values.

    A single pass: each row carries an array of the names of its failing
    columns, which is exploded (rows without failures produce nothing).
    """
    failures = F.array_compact(
        F.array(*[F.when(is_null_or_blank(c), F.lit(c.lower())) for c in cols])
    )
    return raw.select(*raw.columns, F.explode(failures).alias("failed_column"))


def null_blank_audit_counts(raw: DataFrame, cols: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """NULL, blank and total failure counts per required column, in one aggregate."""
    counts = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.col(c) == F.lit("")).alias(f"b{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c.lower()).alias("failed_column"),
                F.col(f"n{i}").alias("null_rows"),
                F.col(f"b{i}").alias("blank_rows"),
                (F.col(f"n{i}") + F.col(f"b{i}")).alias("failed_rows"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(rows))


def split_contact_name(
    df: DataFrame, col: str = "contactfullname", sep: str = " ", capitalize: bool = False
) -> DataFrame:
    """Add ``contactlastname`` and ``contactfirstname`` from the full name.

    The name is split at every single ``sep`` without trimming: field 1 is the
    first name, field 2 the last name ('' when absent), later fields are
    dropped.  ``capitalize`` upper-cases the first letter and lower-cases the
    rest of each part.
    """
    first, last = split_field(col, sep, 1), split_field(col, sep, 2)
    if capitalize:
        first, last = F.initcap(F.lower(first)), F.initcap(F.lower(last))
    return df.withColumns({"contactlastname": last, "contactfirstname": first})


def add_date_parts(df: DataFrame, col: str = "orderdate") -> DataFrame:
    """Add ``qtr_id``, ``month_id`` and ``year_id`` of the order date."""
    return df.withColumns(
        {
            "qtr_id": F.quarter(col).cast("int"),
            "month_id": F.month(col).cast("int"),
            "year_id": F.year(col).cast("int"),
        }
    )


def quantity_fences(
    typed: DataFrame, col: str = QUANTITY, k: float = 1.5, approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """One row: q1, q3, iqr, lower_bound, upper_bound of the non-NULL values.

    Exact quartiles interpolate at position p·(n−1); ``approximate`` uses
    Spark's quantile summary, whose quartiles are values present in the data.
    """
    if approximate:
        quartiles = approx_percentiles(typed, col, [0.25, 0.75], ["q1", "q3"], accuracy)
    else:
        quartiles = exact_percentiles(typed, col, [0.25, 0.75], ["q1", "q3"])
    return iqr_fences(quartiles, k)


def _fence_values(typed: DataFrame, col: str, k: float) -> tuple:
    """(lower, upper) fences as Python values, from a one-row aggregate."""
    row = quantity_fences(typed, col, k).first()
    return row["lower_bound"], row["upper_bound"]


def _outside(col: str, lower, upper) -> Column:
    q = F.col(col).cast("double")
    return (q < F.lit(lower).cast("double")) | (q > F.lit(upper).cast("double"))


def quantity_outliers_iqr(typed: DataFrame, col: str = QUANTITY, k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the box-plot fences.

    The fences are one aggregate over the quantity column; they enter the row
    filter as constants, so the row pass is a single scan with no join.
    """
    return typed.filter(_outside(col, *_fence_values(typed, col, k)))


def quantity_outliers_zscore(
    typed: DataFrame, col: str = QUANTITY, threshold: float = 3.0
) -> DataFrame:
    """Rows whose |z-score| is strictly above ``threshold``, with avg, stddev, z_score.

    A zero or undefined standard deviation gives NULL z-scores, so no rows.
    """
    stats = mean_and_stddev(typed, col).first()
    avg = F.lit(stats["avg"]).cast("double")
    std = F.lit(stats["stddev"]).cast("double")
    z = F.try_divide(F.col(col).cast("double") - avg, std)
    return (
        typed.select(*typed.columns, avg.alias("avg"), std.alias("stddev"), z.alias("z_score"))
        .filter(F.abs(F.col("z_score")) > F.lit(threshold))
    )


def quantity_impute_mean(
    typed: DataFrame, col: str = QUANTITY, k: float = 1.5, scale: int = 6
) -> DataFrame:
    """Replace values outside the fences by the mean of all non-NULL values.

    The mean includes the outliers and repeated rows and is rounded half away
    from zero to ``scale`` decimals; NULLs and values inside stay.  Quartiles
    and mean come from one aggregate over the quantity column.
    """
    q = F.col(col).cast("double")
    stats = typed.agg(
        F.percentile(q, F.lit(0.25)).alias("q1"),
        F.percentile(q, F.lit(0.75)).alias("q3"),
        F.round(F.avg(col), scale).alias("mean"),
    ).first()
    mean = stats["mean"]
    lower = upper = None
    if stats["q1"] is not None:
        iqr = stats["q3"] - stats["q1"]
        lower, upper = stats["q1"] - k * iqr, stats["q3"] + k * iqr
    out_type = typed.schema[col].dataType.simpleString()
    return update_where(
        typed, _outside(col, lower, upper), {col: F.lit(mean).cast(out_type)}
    )


def quantity_outliers_removed(typed: DataFrame, col: str = QUANTITY, k: float = 1.5) -> DataFrame:
    """Delete rows whose value lies strictly outside the fences; NULLs stay."""
    return delete_where(typed, _outside(col, *_fence_values(typed, col, k)))


def enrich(typed: DataFrame) -> DataFrame:
    """Typed lines plus contact name parts and date parts (26 columns)."""
    return add_date_parts(split_contact_name(typed))


def complete_rows(df: DataFrame, required: list[str] = RAW_ORDER_LINE_COLUMNS) -> DataFrame:
    """Rows whose ``required`` columns are all non-NULL; '' text passes."""
    return filter_not_null(df, required)


def clean_sales_table(
    raw: DataFrame, outliers: str = "remove", strict: bool = False, k: float = 1.5
) -> DataFrame:
    """The clean sales table: typed, enriched, outliers treated, complete rows.

    ``outliers`` is ``"remove"`` (delete rows outside the quantity fences) or
    ``"impute"`` (replace their quantity by the mean).  Fences and mean come
    from all typed rows, before incomplete rows are dropped.
    """
    typed = cast_sales_types(raw, strict=strict)
    if outliers == "remove":
        treated = quantity_outliers_removed(typed, QUANTITY, k)
    elif outliers == "impute":
        treated = quantity_impute_mean(typed, QUANTITY, k)
    else:
        raise ValueError(f"outliers must be 'remove' or 'impute', not {outliers!r}")
    return complete_rows(enrich(treated))


def quarantine_reasons(raw: DataFrame) -> Column:
    """Array of failure reasons for a raw line, in column order.

    Typed columns fail as ``<col>:missing`` (NULL or '') or ``<col>:invalid``
    (text that does not type); other columns fail as ``<col>:missing`` when
    NULL.
    """
    checks = []
    for c in RAW_ORDER_LINE_COLUMNS:
        if c in TYPED_COLUMNS:
            checks.append(
                F.when(is_null_or_blank(c), F.lit(f"{c}:missing")).when(
                    typed_value(c).isNull(), F.lit(f"{c}:invalid")
                )
            )
    for c in RAW_ORDER_LINE_COLUMNS:
        if c not in TYPED_COLUMNS:
            checks.append(F.when(F.col(c).isNull(), F.lit(f"{c}:missing")))
    return F.array_compact(F.array(*checks))


def split_loadable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable typed and enriched rows, quarantined raw rows with ``reasons``)."""
    tagged = raw.withColumn("reasons", quarantine_reasons(raw))
    quarantined = tagged.filter(F.size("reasons") > 0)
    loadable = enrich(cast_sales_types(tagged.filter(F.size("reasons") == 0).drop("reasons")))
    return loadable, quarantined
