"""Reference SQL (DuckDB dialect) for what the streaming jobs hold once every file is read."""

from strata.plans.layers_sql import LINE_AMOUNT_SQL, SILVER_ORDERS_LATEST

# The current fact with each line's arrival: the earliest landed_at of its copies.
FACT_WITH_ARRIVAL = f"""
WITH lines AS (
  SELECT OrderID, ProductID, UnitPrice, Quantity, Discount, min(landed_at) AS arrival FROM order_lines
  WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL AND Quantity > 0
  GROUP BY OrderID, ProductID, UnitPrice, Quantity, Discount),
o AS ({SILVER_ORDERS_LATEST})
SELECT l.OrderID, l.ProductID, l.Quantity, {LINE_AMOUNT_SQL.replace('Quantity', 'l.Quantity').replace('UnitPrice', 'l.UnitPrice').replace('Discount', 'l.Discount')} AS LineAmount,
  o.OrderDate, l.arrival, (o.OrderDate + INTERVAL 8 DAY) AS cutoff
FROM lines l JOIN o ON l.OrderID = o.OrderID
"""

STREAM_DAILY_REVENUE = f"""
SELECT OrderDate AS day, count(*)::BIGINT AS lines, coalesce(sum(LineAmount), 0)::DECIMAL(28,2) AS net_revenue
FROM ({FACT_WITH_ARRIVAL}) f WHERE arrival < cutoff GROUP BY OrderDate
"""

STREAM_LATE_LINES = f"""
SELECT OrderID, ProductID, Quantity, LineAmount, OrderDate, arrival,
  floor((epoch_us(arrival) - epoch_us(cutoff)) / 86400000000)::INT AS days_late
FROM ({FACT_WITH_ARRIVAL}) f WHERE arrival >= cutoff
"""
