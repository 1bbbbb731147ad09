"""Next-month demand per product from the history of sales lines.

Units are summed per product and calendar month (cancelled orders excluded).
For each product a least-squares line is fitted through every month from its
first sale to the last complete month before ``as_of``, months without sales
counting as zero. The zero months are never materialised: sums over the month
index are closed-form, and only months with sales contribute to the sums of
units, so the fit is one aggregation per product with no densifying join.
Products without any sales are forecast to sell nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterbook.functions import canon


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def demand_forecast(products: DataFrame, so_items: DataFrame, sales_orders: DataFrame, as_of: str) -> DataFrame:
    target = _month_index(F.lit(as_of).cast("timestamp_ntz"))  # the month being forecast
    orders = (sales_orders.filter(~F.coalesce(canon("status") == "cancelled", F.lit(False))
                                  & F.col("order_date").isNotNull())
              .select("so_id", _month_index("order_date").alias("m")))
    monthly = (so_items.filter(F.col("product_id").isNotNull()).join(orders, "so_id")
               .filter(F.col("m") < target)
               .groupBy("product_id", "m").agg(F.sum("quantity").cast("double").alias("y")))
    per = monthly.groupBy("product_id").agg(F.min("m").alias("m0"), F.sum("y").alias("sy"),
                                            F.sum(F.col("y") * F.col("m")).alias("sym"),
                                            F.max(F.struct("m", "y")).alias("_last"))
    n = (target - F.col("m0")).cast("double")                      # months in the fitted span
    sx = n * (n - 1) / 2                                          # sum of x = m - m0 over 0..n-1
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sxy = F.col("sym") - F.col("m0") * F.col("sy")
    den = n * sxx - sx * sx
    slope = F.when(den > 0, (n * sxy - sx * F.col("sy")) / den).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sx) / n
    forecast = F.greatest(intercept + slope * n, F.lit(0.0))
    out = per.select("product_id", n.cast("int").alias("months_of_history"),
                     (F.col("sy") / n).alias("avg_monthly_units"),
                     F.when(F.col("_last.m") == target - 1, F.col("_last.y")).otherwise(F.lit(0.0))
                     .alias("last_month_units"),
                     slope.alias("trend_per_month"), forecast.alias("forecast_units"))
    zero = {c: 0 for c in out.columns if c != "product_id"}  # a product without history
    return products.select("product_id", "sku", "name").join(out, "product_id", "left").fillna(zero)
