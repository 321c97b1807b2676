-- Raw source row counts and the counts of the nine built tables.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), c AS (SELECT * FROM s WHERE Status = 5 AND ShipDate IS NOT NULL),
p AS (SELECT * FROM product WHERE ProductID > 0 AND Name IS NOT NULL)
SELECT 'source' AS layer, 'sales_order_header' AS table_name, COUNT(*) AS row_count FROM sales_order_header
UNION ALL SELECT 'source' AS layer, 'sales_order_detail' AS table_name, COUNT(*) AS row_count FROM sales_order_detail
UNION ALL SELECT 'source' AS layer, 'sales_customer' AS table_name, COUNT(*) AS row_count FROM sales_customer
UNION ALL SELECT 'source' AS layer, 'person' AS table_name, COUNT(*) AS row_count FROM person
UNION ALL SELECT 'source' AS layer, 'product' AS table_name, COUNT(*) AS row_count FROM product
UNION ALL SELECT 'source' AS layer, 'product_subcategory' AS table_name, COUNT(*) AS row_count FROM product_subcategory
UNION ALL SELECT 'source' AS layer, 'product_category' AS table_name, COUNT(*) AS row_count FROM product_category
UNION ALL SELECT 'bronze', 'bronze_sales_orders', COUNT(*) FROM b
UNION ALL SELECT 'bronze', 'bronze_customers', COUNT(*) FROM sales_customer
UNION ALL SELECT 'bronze', 'bronze_products', COUNT(*) FROM p
UNION ALL SELECT 'silver', 'silver_sales_orders', COUNT(*) FROM s
UNION ALL SELECT 'silver', 'silver_customers', COUNT(*) FROM sales_customer
UNION ALL SELECT 'silver', 'silver_products', COUNT(*) FROM p
UNION ALL SELECT 'gold', 'gold_sales_summary', COUNT(DISTINCT CAST(OrderDate AS DATE)) + MAX(CASE WHEN OrderDate IS NULL THEN 1 ELSE 0 END) FROM c
UNION ALL SELECT 'gold', 'gold_customer_metrics', COUNT(*) FROM sales_customer
UNION ALL SELECT 'gold', 'gold_product_performance', COUNT(*) FROM p
