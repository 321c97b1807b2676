-- Distinct detail rows the silver layer drops, with the first rule they break.
WITH h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS rn
        FROM sales_order_header
        WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL) t
    WHERE rn = 1), d AS (SELECT DISTINCT * FROM sales_order_detail),
x AS (SELECT d.*, h.SalesOrderID IS NOT NULL AS has_header
      FROM d LEFT JOIN (SELECT SalesOrderID FROM h) h ON d.SalesOrderID = h.SalesOrderID),
y AS (SELECT SalesOrderID, SalesOrderDetailID, ProductID, OrderQty, UnitPrice, LineTotal,
    CASE WHEN NOT has_header THEN 'no_header'
         WHEN SalesOrderID <= 0 THEN 'bad_order_id'
         WHEN OrderQty IS NULL OR OrderQty <= 0 THEN 'bad_quantity'
         WHEN UnitPrice IS NULL OR UnitPrice < 0 THEN 'bad_price'
         WHEN LineTotal IS NULL OR LineTotal < 0 THEN 'bad_line_total' END AS reason
    FROM x)
SELECT * FROM y WHERE reason IS NOT NULL
