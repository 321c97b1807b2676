-- The declared checks on bronze order lines.
WITH h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS rn
        FROM sales_order_header
        WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL) t
    WHERE rn = 1), d AS (SELECT DISTINCT * FROM sales_order_detail), b AS (
    SELECT h.SalesOrderID, d.SalesOrderDetailID, h.OrderDate, h.DueDate, h.ShipDate, h.Status,
           h.OnlineOrderFlag, h.CustomerID, h.SalesPersonID, h.TerritoryID, h.ShipMethodID,
           d.ProductID, d.SpecialOfferID, d.OrderQty, d.UnitPrice, d.UnitPriceDiscount,
           d.LineTotal, h.SubTotal, h.TaxAmt, h.Freight, h.TotalDue
    FROM h JOIN d ON h.SalesOrderID = d.SalesOrderID
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), bl AS (
    SELECT b.SalesOrderID AS sales_order_id, b.SalesOrderDetailID AS order_detail_id, b.OrderDate AS order_date,
           b.ShipDate AS ship_date, b.Status AS status, b.CustomerID AS customer_id, b.ProductID AS product_id,
           b.OrderQty AS order_qty, b.UnitPrice AS unit_price, b.LineTotal AS line_total,
           CASE WHEN b.UnitPrice > 0 THEN b.UnitPriceDiscount::DOUBLE / b.UnitPrice::DOUBLE * 100 ELSE 0 END AS dp
    FROM b)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'not_null' AS check_name, 'sales_order_id' AS column_name, COUNT(*) FILTER (WHERE sales_order_id IS NULL) AS failures, COUNT(*) FILTER (WHERE sales_order_id IS NULL) AS failed_rows FROM bl
UNION ALL
SELECT 'not_null' AS check_name, 'order_detail_id' AS column_name, COUNT(*) FILTER (WHERE order_detail_id IS NULL) AS failures, COUNT(*) FILTER (WHERE order_detail_id IS NULL) AS failed_rows FROM bl
UNION ALL
SELECT 'not_null' AS check_name, 'order_date' AS column_name, COUNT(*) FILTER (WHERE order_date IS NULL) AS failures, COUNT(*) FILTER (WHERE order_date IS NULL) AS failed_rows FROM bl
UNION ALL
SELECT 'not_null' AS check_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS failures, COUNT(*) FILTER (WHERE customer_id IS NULL) AS failed_rows FROM bl
UNION ALL
SELECT 'not_null' AS check_name, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS failures, COUNT(*) FILTER (WHERE product_id IS NULL) AS failed_rows FROM bl
UNION ALL
SELECT 'not_null' AS check_name, 'order_qty' AS column_name, COUNT(*) FILTER (WHERE order_qty IS NULL) AS failures, COUNT(*) FILTER (WHERE order_qty IS NULL) AS failed_rows FROM bl
UNION ALL
SELECT 'not_null' AS check_name, 'unit_price' AS column_name, COUNT(*) FILTER (WHERE unit_price IS NULL) AS failures, COUNT(*) FILTER (WHERE unit_price IS NULL) AS failed_rows FROM bl
UNION ALL
SELECT 'not_null' AS check_name, 'line_total' AS column_name, COUNT(*) FILTER (WHERE line_total IS NULL) AS failures, COUNT(*) FILTER (WHERE line_total IS NULL) AS failed_rows FROM bl
UNION ALL
SELECT 'unique_combination', 'sales_order_id, order_detail_id', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT sales_order_id, order_detail_id, COUNT(*) AS n FROM bl GROUP BY 1, 2 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'accepted_values', 'status', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT status, COUNT(*) AS n FROM bl WHERE status IS NOT NULL AND status NOT IN (1, 2, 3, 4, 5, 6) GROUP BY status)
UNION ALL
SELECT 'relationships', 'customer_id', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT customer_id, COUNT(*) AS n FROM bl WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT CustomerID FROM sales_customer WHERE CustomerID IS NOT NULL) GROUP BY 1)
UNION ALL
SELECT 'relationships', 'product_id', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT product_id, COUNT(*) AS n FROM bl WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT ProductID FROM product WHERE ProductID > 0 AND Name IS NOT NULL) GROUP BY 1)
UNION ALL
SELECT 'positive', 'order_qty', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT order_qty, COUNT(*) AS n FROM bl WHERE order_qty <= 0 OR order_qty IS NULL GROUP BY order_qty)
UNION ALL
SELECT 'positive', 'unit_price', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT unit_price, COUNT(*) AS n FROM bl WHERE unit_price <= 0 OR unit_price IS NULL GROUP BY unit_price)
UNION ALL
SELECT 'positive', 'line_total', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT line_total, COUNT(*) AS n FROM bl WHERE line_total <= 0 OR line_total IS NULL GROUP BY line_total)
UNION ALL
SELECT 'percentage', 'discount_percentage', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT dp, COUNT(*) AS n FROM bl WHERE dp < 0 OR dp > 100 OR dp IS NULL GROUP BY dp)
UNION ALL
SELECT 'no_future_dates', 'order_date', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT order_date, COUNT(*) AS n FROM bl WHERE order_date > TIMESTAMP '2023-07-15 00:00:00' GROUP BY order_date)
UNION ALL
SELECT 'no_future_dates', 'ship_date', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT ship_date, COUNT(*) AS n FROM bl WHERE ship_date > TIMESTAMP '2023-07-15 00:00:00' GROUP BY ship_date)
) x
