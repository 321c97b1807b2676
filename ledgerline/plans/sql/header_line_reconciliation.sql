-- Current orders whose SubTotal disagrees with the sum of their distinct lines.
WITH h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS rn
        FROM sales_order_header
        WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL) t
    WHERE rn = 1), d AS (SELECT DISTINCT * FROM sales_order_detail),
l AS (SELECT SalesOrderID, SUM(LineTotal) AS s, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE LineTotal IS NULL) AS nulls FROM d GROUP BY SalesOrderID),
j AS (SELECT h.SalesOrderID, h.SubTotal, COALESCE(l.s, 0) AS lines_total, COALESCE(l.n, 0) AS line_count,
             COALESCE(l.nulls, 0) AS nulls FROM h LEFT JOIN l ON h.SalesOrderID = l.SalesOrderID)
SELECT SalesOrderID, SubTotal, lines_total, line_count, SubTotal - lines_total AS difference
FROM j WHERE abs(SubTotal - lines_total) > 0.01 OR nulls > 0
