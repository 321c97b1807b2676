-- Per-table load counts of the seven typed source tables.
SELECT 'sales_order_header' AS source_table, (SELECT COUNT(*) FROM sales_order_header) AS rows_read,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_order_header)) AS distinct_rows,
    (SELECT COUNT(*) FROM sales_order_header WHERE SalesOrderID IS NULL) AS null_keys,
    (SELECT COUNT(DISTINCT SalesOrderID) FROM sales_order_header) AS distinct_keys,
    (SELECT MAX(ModifiedDate) FROM sales_order_header) AS max_modified_date
UNION ALL
SELECT 'sales_order_detail' AS source_table, (SELECT COUNT(*) FROM sales_order_detail) AS rows_read,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_order_detail)) AS distinct_rows,
    (SELECT COUNT(*) FROM sales_order_detail WHERE SalesOrderID IS NULL) AS null_keys,
    (SELECT COUNT(DISTINCT SalesOrderID) FROM sales_order_detail) AS distinct_keys,
    (SELECT MAX(ModifiedDate) FROM sales_order_detail) AS max_modified_date
UNION ALL
SELECT 'sales_customer' AS source_table, (SELECT COUNT(*) FROM sales_customer) AS rows_read,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_customer)) AS distinct_rows,
    (SELECT COUNT(*) FROM sales_customer WHERE CustomerID IS NULL) AS null_keys,
    (SELECT COUNT(DISTINCT CustomerID) FROM sales_customer) AS distinct_keys,
    (SELECT MAX(ModifiedDate) FROM sales_customer) AS max_modified_date
UNION ALL
SELECT 'person' AS source_table, (SELECT COUNT(*) FROM person) AS rows_read,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM person)) AS distinct_rows,
    (SELECT COUNT(*) FROM person WHERE BusinessEntityID IS NULL) AS null_keys,
    (SELECT COUNT(DISTINCT BusinessEntityID) FROM person) AS distinct_keys,
    (SELECT MAX(ModifiedDate) FROM person) AS max_modified_date
UNION ALL
SELECT 'product' AS source_table, (SELECT COUNT(*) FROM product) AS rows_read,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product)) AS distinct_rows,
    (SELECT COUNT(*) FROM product WHERE ProductID IS NULL) AS null_keys,
    (SELECT COUNT(DISTINCT ProductID) FROM product) AS distinct_keys,
    (SELECT MAX(ModifiedDate) FROM product) AS max_modified_date
UNION ALL
SELECT 'product_subcategory' AS source_table, (SELECT COUNT(*) FROM product_subcategory) AS rows_read,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_subcategory)) AS distinct_rows,
    (SELECT COUNT(*) FROM product_subcategory WHERE ProductSubcategoryID IS NULL) AS null_keys,
    (SELECT COUNT(DISTINCT ProductSubcategoryID) FROM product_subcategory) AS distinct_keys,
    (SELECT MAX(ModifiedDate) FROM product_subcategory) AS max_modified_date
UNION ALL
SELECT 'product_category' AS source_table, (SELECT COUNT(*) FROM product_category) AS rows_read,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category)) AS distinct_rows,
    (SELECT COUNT(*) FROM product_category WHERE ProductCategoryID IS NULL) AS null_keys,
    (SELECT COUNT(DISTINCT ProductCategoryID) FROM product_category) AS distinct_keys,
    (SELECT MAX(ModifiedDate) FROM product_category) AS max_modified_date
