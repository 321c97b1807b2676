-- Daily completed revenue where the lines of March to May 2023 are rebuilt and all others are as loaded before 2023-06-15.
WITH loads(is_new, until) AS (VALUES (false, TIMESTAMP '2023-06-15'), (true, TIMESTAMP '9999-01-01')),
h AS (
    SELECT * FROM sales_order_header JOIN loads ON ModifiedDate < until WHERE SalesOrderID > 0
    QUALIFY row_number() OVER (PARTITION BY is_new, SalesOrderID ORDER BY ModifiedDate DESC) = 1),
d AS (SELECT DISTINCT d.*, is_new FROM sales_order_detail d JOIN loads ON ModifiedDate < until),
lines AS (
    SELECT is_new, SalesOrderID, LineTotal, OrderDate::DATE AS order_date FROM h JOIN d USING (is_new, SalesOrderID)
    WHERE Status = 5 AND ShipDate IS NOT NULL AND OrderQty > 0 AND UnitPrice >= 0 AND LineTotal >= 0),
kept AS (
    SELECT *, coalesce(order_date BETWEEN '2023-03-01' AND '2023-05-31', false) AS refreshed FROM lines
    WHERE is_new = coalesce(order_date BETWEEN '2023-03-01' AND '2023-05-31', false)),
daily AS (SELECT order_date, count(DISTINCT SalesOrderID) AS total_orders, sum(LineTotal) AS total_revenue, refreshed FROM kept GROUP BY ALL)
SELECT order_date, total_orders, total_revenue,
       sum(total_revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS ytd_revenue, refreshed
FROM daily
