-- Latest header version per order with the number of distinct versions.
WITH h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS rn
        FROM sales_order_header
        WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL) t
    WHERE rn = 1),
v AS (SELECT SalesOrderID, COUNT(DISTINCT ModifiedDate)::INTEGER AS versions
      FROM sales_order_header WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL
      GROUP BY SalesOrderID)
SELECT h.*, v.versions FROM h JOIN v USING (SalesOrderID)
