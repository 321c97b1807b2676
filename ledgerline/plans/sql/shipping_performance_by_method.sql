-- Shipped, on-time and late orders and mean days per ship method and month.
WITH h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS rn
        FROM sales_order_header
        WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL) t
    WHERE rn = 1)
SELECT ShipMethodID AS ship_method_id, CAST(date_trunc('month', OrderDate) AS DATE) AS month,
    COUNT(*) AS shipped_orders, COUNT(*) FILTER (WHERE ShipDate <= DueDate) AS on_time_orders,
    COUNT(*) FILTER (WHERE NOT COALESCE(ShipDate <= DueDate, FALSE)) AS late_orders,
    AVG(datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE))::DOUBLE) AS avg_days_to_ship,
    AVG(CASE WHEN NOT COALESCE(ShipDate <= DueDate, FALSE)
             THEN datediff('day', CAST(DueDate AS DATE), CAST(ShipDate AS DATE)) END::DOUBLE) AS avg_days_late
FROM h WHERE ShipDate IS NOT NULL AND OrderDate IS NOT NULL GROUP BY 1, 2
