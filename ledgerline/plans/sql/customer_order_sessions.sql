-- Buying spells per customer separated by gaps of more than 30 days.
WITH h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS rn
        FROM sales_order_header
        WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL) t
    WHERE rn = 1),
x AS (SELECT CustomerID, SalesOrderID, OrderDate, TotalDue,
             LAG(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate, SalesOrderID) AS prev
      FROM h WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL),
y AS (SELECT *, SUM(CASE WHEN prev IS NULL OR OrderDate > prev + INTERVAL 30 DAY THEN 1 ELSE 0 END)
          OVER (PARTITION BY CustomerID ORDER BY OrderDate, SalesOrderID
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell_number FROM x)
SELECT CustomerID AS customer_id, spell_number::INTEGER AS spell_number, MIN(OrderDate) AS spell_start,
       MAX(OrderDate) AS spell_end, COUNT(*) AS orders, SUM(TotalDue) AS total_due
FROM y GROUP BY 1, 2
