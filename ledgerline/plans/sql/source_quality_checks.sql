-- The thirty declared checks on the raw source rows.
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'sales_order_header' AS source_table, 'not_null' AS check_name, 'SalesOrderID' AS column_name, COUNT(*) FILTER (WHERE SalesOrderID IS NULL) AS failures, COUNT(*) FILTER (WHERE SalesOrderID IS NULL) AS failed_rows FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS source_table, 'not_null' AS check_name, 'OrderDate' AS column_name, COUNT(*) FILTER (WHERE OrderDate IS NULL) AS failures, COUNT(*) FILTER (WHERE OrderDate IS NULL) AS failed_rows FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS source_table, 'not_null' AS check_name, 'CustomerID' AS column_name, COUNT(*) FILTER (WHERE CustomerID IS NULL) AS failures, COUNT(*) FILTER (WHERE CustomerID IS NULL) AS failed_rows FROM sales_order_header
UNION ALL
SELECT 'sales_order_header', 'unique', 'SalesOrderID', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT SalesOrderID, COUNT(*) AS n FROM sales_order_header WHERE SalesOrderID IS NOT NULL GROUP BY SalesOrderID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'sales_order_header', 'accepted_values', 'Status', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT Status, COUNT(*) AS n FROM sales_order_header WHERE Status IS NOT NULL AND Status NOT IN (1, 2, 3, 4, 5, 6) GROUP BY Status)
UNION ALL
SELECT 'sales_order_detail' AS source_table, 'not_null' AS check_name, 'SalesOrderID' AS column_name, COUNT(*) FILTER (WHERE SalesOrderID IS NULL) AS failures, COUNT(*) FILTER (WHERE SalesOrderID IS NULL) AS failed_rows FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS source_table, 'not_null' AS check_name, 'SalesOrderDetailID' AS column_name, COUNT(*) FILTER (WHERE SalesOrderDetailID IS NULL) AS failures, COUNT(*) FILTER (WHERE SalesOrderDetailID IS NULL) AS failed_rows FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS source_table, 'not_null' AS check_name, 'ProductID' AS column_name, COUNT(*) FILTER (WHERE ProductID IS NULL) AS failures, COUNT(*) FILTER (WHERE ProductID IS NULL) AS failed_rows FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS source_table, 'not_null' AS check_name, 'OrderQty' AS column_name, COUNT(*) FILTER (WHERE OrderQty IS NULL) AS failures, COUNT(*) FILTER (WHERE OrderQty IS NULL) AS failed_rows FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS source_table, 'not_null' AS check_name, 'UnitPrice' AS column_name, COUNT(*) FILTER (WHERE UnitPrice IS NULL) AS failures, COUNT(*) FILTER (WHERE UnitPrice IS NULL) AS failed_rows FROM sales_order_detail
UNION ALL
SELECT 'sales_customer' AS source_table, 'not_null' AS check_name, 'CustomerID' AS column_name, COUNT(*) FILTER (WHERE CustomerID IS NULL) AS failures, COUNT(*) FILTER (WHERE CustomerID IS NULL) AS failed_rows FROM sales_customer
UNION ALL
SELECT 'sales_customer', 'unique', 'CustomerID', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT CustomerID, COUNT(*) AS n FROM sales_customer WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'product' AS source_table, 'not_null' AS check_name, 'ProductID' AS column_name, COUNT(*) FILTER (WHERE ProductID IS NULL) AS failures, COUNT(*) FILTER (WHERE ProductID IS NULL) AS failed_rows FROM product
UNION ALL
SELECT 'product' AS source_table, 'not_null' AS check_name, 'Name' AS column_name, COUNT(*) FILTER (WHERE Name IS NULL) AS failures, COUNT(*) FILTER (WHERE Name IS NULL) AS failed_rows FROM product
UNION ALL
SELECT 'product' AS source_table, 'not_null' AS check_name, 'ProductNumber' AS column_name, COUNT(*) FILTER (WHERE ProductNumber IS NULL) AS failures, COUNT(*) FILTER (WHERE ProductNumber IS NULL) AS failed_rows FROM product
UNION ALL
SELECT 'product' AS source_table, 'not_null' AS check_name, 'ListPrice' AS column_name, COUNT(*) FILTER (WHERE ListPrice IS NULL) AS failures, COUNT(*) FILTER (WHERE ListPrice IS NULL) AS failed_rows FROM product
UNION ALL
SELECT 'product' AS source_table, 'not_null' AS check_name, 'SellStartDate' AS column_name, COUNT(*) FILTER (WHERE SellStartDate IS NULL) AS failures, COUNT(*) FILTER (WHERE SellStartDate IS NULL) AS failed_rows FROM product
UNION ALL
SELECT 'product', 'unique', 'ProductID', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT ProductID, COUNT(*) AS n FROM product WHERE ProductID IS NOT NULL GROUP BY ProductID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'product', 'unique', 'ProductNumber', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT ProductNumber, COUNT(*) AS n FROM product WHERE ProductNumber IS NOT NULL GROUP BY ProductNumber HAVING COUNT(*) > 1)
UNION ALL
SELECT 'product_subcategory' AS source_table, 'not_null' AS check_name, 'ProductSubcategoryID' AS column_name, COUNT(*) FILTER (WHERE ProductSubcategoryID IS NULL) AS failures, COUNT(*) FILTER (WHERE ProductSubcategoryID IS NULL) AS failed_rows FROM product_subcategory
UNION ALL
SELECT 'product_subcategory' AS source_table, 'not_null' AS check_name, 'ProductCategoryID' AS column_name, COUNT(*) FILTER (WHERE ProductCategoryID IS NULL) AS failures, COUNT(*) FILTER (WHERE ProductCategoryID IS NULL) AS failed_rows FROM product_subcategory
UNION ALL
SELECT 'product_subcategory' AS source_table, 'not_null' AS check_name, 'Name' AS column_name, COUNT(*) FILTER (WHERE Name IS NULL) AS failures, COUNT(*) FILTER (WHERE Name IS NULL) AS failed_rows FROM product_subcategory
UNION ALL
SELECT 'product_subcategory', 'unique', 'ProductSubcategoryID', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT ProductSubcategoryID, COUNT(*) AS n FROM product_subcategory WHERE ProductSubcategoryID IS NOT NULL GROUP BY ProductSubcategoryID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'product_category' AS source_table, 'not_null' AS check_name, 'ProductCategoryID' AS column_name, COUNT(*) FILTER (WHERE ProductCategoryID IS NULL) AS failures, COUNT(*) FILTER (WHERE ProductCategoryID IS NULL) AS failed_rows FROM product_category
UNION ALL
SELECT 'product_category' AS source_table, 'not_null' AS check_name, 'Name' AS column_name, COUNT(*) FILTER (WHERE Name IS NULL) AS failures, COUNT(*) FILTER (WHERE Name IS NULL) AS failed_rows FROM product_category
UNION ALL
SELECT 'product_category', 'unique', 'ProductCategoryID', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT ProductCategoryID, COUNT(*) AS n FROM product_category WHERE ProductCategoryID IS NOT NULL GROUP BY ProductCategoryID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'person' AS source_table, 'not_null' AS check_name, 'BusinessEntityID' AS column_name, COUNT(*) FILTER (WHERE BusinessEntityID IS NULL) AS failures, COUNT(*) FILTER (WHERE BusinessEntityID IS NULL) AS failed_rows FROM person
UNION ALL
SELECT 'person' AS source_table, 'not_null' AS check_name, 'FirstName' AS column_name, COUNT(*) FILTER (WHERE FirstName IS NULL) AS failures, COUNT(*) FILTER (WHERE FirstName IS NULL) AS failed_rows FROM person
UNION ALL
SELECT 'person' AS source_table, 'not_null' AS check_name, 'LastName' AS column_name, COUNT(*) FILTER (WHERE LastName IS NULL) AS failures, COUNT(*) FILTER (WHERE LastName IS NULL) AS failed_rows FROM person
UNION ALL
SELECT 'person', 'unique', 'BusinessEntityID', COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT BusinessEntityID, COUNT(*) AS n FROM person WHERE BusinessEntityID IS NOT NULL GROUP BY BusinessEntityID HAVING COUNT(*) > 1)
) x
