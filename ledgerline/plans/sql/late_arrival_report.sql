-- Header versions that arrived more than 14 days after their order date, per load date.
WITH x AS (SELECT DISTINCT * FROM sales_order_header WHERE OrderDate IS NOT NULL),
l AS (SELECT * FROM x WHERE ModifiedDate > OrderDate + INTERVAL 14 DAY)
SELECT CAST(ModifiedDate AS DATE) AS load_date, COUNT(*) AS late_rows,
       COUNT(DISTINCT SalesOrderID) AS late_orders,
       MAX(floor(epoch_us(ModifiedDate - OrderDate) / 86400000000.0))::INTEGER AS max_lateness_days
FROM l GROUP BY 1
