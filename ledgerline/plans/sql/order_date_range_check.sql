-- Current-header order dates outside 2019-07-01 .. 2023-07-01 midnight, grouped by value.
WITH h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS rn
        FROM sales_order_header
        WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL) t
    WHERE rn = 1)
SELECT OrderDate AS date_value, COUNT(*) AS invalid_count, 'Date outside valid range' AS error_message,
    DATE '2019-07-01' AS expected_start_date, DATE '2023-07-01' AS expected_end_date
FROM h WHERE OrderDate < TIMESTAMP '2019-07-01' OR OrderDate > TIMESTAMP '2023-07-01'
GROUP BY OrderDate
