"""Derived order and product features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.dates import days_between


def delivery_metrics(orders: DataFrame, delivered_status: str = "delivered") -> DataFrame:
    """Add delivery measures in calendar days.

    ``delivery_days`` only for delivered orders; ``actual_delivery_time`` and
    ``estimated_delivery_time`` from the purchase date; ``delay`` is actual >
    estimated and ``delay_time`` actual - estimated, NULL when a date is missing.
    """
    actual = days_between("order_delivered_customer_date", "order_purchase_timestamp")
    estimated = days_between("order_estimated_delivery_date", "order_purchase_timestamp")
    return (orders
            .withColumn("delivery_days",
                        F.when(F.col("order_status") == delivered_status, actual))
            .withColumn("actual_delivery_time", actual)
            .withColumn("estimated_delivery_time", estimated)
            .withColumn("delay", F.col("actual_delivery_time") > F.col("estimated_delivery_time"))
            .withColumn("delay_time",
                        F.col("actual_delivery_time") - F.col("estimated_delivery_time")))


def status_flags(df: DataFrame, status: str = "order_status") -> DataFrame:
    """0/1 ``is_delivered`` and ``is_cancelled``; exact text, NULL gives 0."""
    s = F.col(status)
    return df.withColumns({
        "is_delivered": F.when(s == "delivered", 1).otherwise(0),
        "is_cancelled": F.when(s == "canceled", 1).otherwise(0),
    })


def line_revenue(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Price plus freight; NULL if either is NULL."""
    p = F.col(price) if isinstance(price, str) else price
    f = F.col(freight) if isinstance(freight, str) else freight
    return p + f


def size_category(weight: str | Column = "product_weight_g", lo: int = 500,
                  hi: int = 2000) -> Column:
    """'Small' under ``lo`` grams, 'Medium' from ``lo`` to ``hi`` inclusive,
    'Large' above; NULL weight gives NULL."""
    w = F.col(weight) if isinstance(weight, str) else weight
    return (F.when(w < lo, "Small").when(w <= hi, "Medium").when(w > hi, "Large"))


def recode(col: str | Column, mapping: dict[str, str], keep_unmapped: bool = True) -> Column:
    """Map exact codes to labels; other codes stay as they are, or become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, label) if out is None else out.when(c == code, label))
    if out is None:
        return c if keep_unmapped else F.lit(None).cast("string")
    return out.otherwise(c) if keep_unmapped else out


# Display labels of the payment type codes.
PAYMENT_LABELS = {"boleto": "Bank Transfer", "credit_card": "Credit Card"}
