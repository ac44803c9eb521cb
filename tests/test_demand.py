"""Demand forecasts on series with a known answer."""

from datetime import datetime

from retailkit.plans.models import product_demand_forecast


def test_trend_over_all_months_for_every_product(spark):
    # Product 1 sells 1, 2, 3, 4 units; product 2 sold once at the start; 3 is only stocked.
    sold = [(1, month) for month in (1, 2, 3, 4) for _ in range(month)] + [(2, 1)]
    rows = [(k, p, datetime(2022, month, 5)) for k, (p, month) in enumerate(sold)]
    items = spark.createDataFrame(rows + rows[:2], "id long, product_id long, created_at timestamp_ntz")
    stock = spark.createDataFrame([(1, None), (1, datetime(2022, 2, 1)), (3, None)],
                                  "product_id long, sold_at timestamp_ntz")
    found = {r.product_id: r for r in product_demand_forecast(items, stock).collect()}
    assert {p: r.forecast_units for p, r in found.items()} == {1: 5.0, 2: 0.0, 3: 0.0}
    assert {p: (r.on_hand, r.to_order) for p, r in found.items()} == {1: (1, 4), 2: (0, 0), 3: (1, 0)}
    assert {r.month_year for r in found.values()} == {"2022-05"}
