-- Rows, exact repeats, multi-version keys and extra versions per source table.
SELECT 'sales_order_header' AS source_table, (SELECT COUNT(*) FROM sales_order_header) AS rows,
        (SELECT COUNT(*) FROM sales_order_header) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_order_header)) AS exact_duplicate_rows,
        (SELECT COUNT(*) FROM (SELECT SalesOrderID FROM (SELECT DISTINCT * FROM sales_order_header) WHERE SalesOrderID IS NOT NULL
                                GROUP BY SalesOrderID HAVING COUNT(*) > 1)) AS multi_version_keys,
        (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_order_header) WHERE SalesOrderID IS NOT NULL)
          - (SELECT COUNT(DISTINCT SalesOrderID) FROM sales_order_header) AS extra_versions
UNION ALL
SELECT 'sales_order_detail' AS source_table, (SELECT COUNT(*) FROM sales_order_detail) AS rows,
        (SELECT COUNT(*) FROM sales_order_detail) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_order_detail)) AS exact_duplicate_rows,
        (SELECT COUNT(*) FROM (SELECT SalesOrderID FROM (SELECT DISTINCT * FROM sales_order_detail) WHERE SalesOrderID IS NOT NULL
                                GROUP BY SalesOrderID HAVING COUNT(*) > 1)) AS multi_version_keys,
        (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_order_detail) WHERE SalesOrderID IS NOT NULL)
          - (SELECT COUNT(DISTINCT SalesOrderID) FROM sales_order_detail) AS extra_versions
UNION ALL
SELECT 'sales_customer' AS source_table, (SELECT COUNT(*) FROM sales_customer) AS rows,
        (SELECT COUNT(*) FROM sales_customer) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_customer)) AS exact_duplicate_rows,
        (SELECT COUNT(*) FROM (SELECT CustomerID FROM (SELECT DISTINCT * FROM sales_customer) WHERE CustomerID IS NOT NULL
                                GROUP BY CustomerID HAVING COUNT(*) > 1)) AS multi_version_keys,
        (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_customer) WHERE CustomerID IS NOT NULL)
          - (SELECT COUNT(DISTINCT CustomerID) FROM sales_customer) AS extra_versions
UNION ALL
SELECT 'person' AS source_table, (SELECT COUNT(*) FROM person) AS rows,
        (SELECT COUNT(*) FROM person) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM person)) AS exact_duplicate_rows,
        (SELECT COUNT(*) FROM (SELECT BusinessEntityID FROM (SELECT DISTINCT * FROM person) WHERE BusinessEntityID IS NOT NULL
                                GROUP BY BusinessEntityID HAVING COUNT(*) > 1)) AS multi_version_keys,
        (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM person) WHERE BusinessEntityID IS NOT NULL)
          - (SELECT COUNT(DISTINCT BusinessEntityID) FROM person) AS extra_versions
UNION ALL
SELECT 'product' AS source_table, (SELECT COUNT(*) FROM product) AS rows,
        (SELECT COUNT(*) FROM product) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product)) AS exact_duplicate_rows,
        (SELECT COUNT(*) FROM (SELECT ProductID FROM (SELECT DISTINCT * FROM product) WHERE ProductID IS NOT NULL
                                GROUP BY ProductID HAVING COUNT(*) > 1)) AS multi_version_keys,
        (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product) WHERE ProductID IS NOT NULL)
          - (SELECT COUNT(DISTINCT ProductID) FROM product) AS extra_versions
UNION ALL
SELECT 'product_subcategory' AS source_table, (SELECT COUNT(*) FROM product_subcategory) AS rows,
        (SELECT COUNT(*) FROM product_subcategory) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_subcategory)) AS exact_duplicate_rows,
        (SELECT COUNT(*) FROM (SELECT ProductSubcategoryID FROM (SELECT DISTINCT * FROM product_subcategory) WHERE ProductSubcategoryID IS NOT NULL
                                GROUP BY ProductSubcategoryID HAVING COUNT(*) > 1)) AS multi_version_keys,
        (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_subcategory) WHERE ProductSubcategoryID IS NOT NULL)
          - (SELECT COUNT(DISTINCT ProductSubcategoryID) FROM product_subcategory) AS extra_versions
UNION ALL
SELECT 'product_category' AS source_table, (SELECT COUNT(*) FROM product_category) AS rows,
        (SELECT COUNT(*) FROM product_category) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category)) AS exact_duplicate_rows,
        (SELECT COUNT(*) FROM (SELECT ProductCategoryID FROM (SELECT DISTINCT * FROM product_category) WHERE ProductCategoryID IS NOT NULL
                                GROUP BY ProductCategoryID HAVING COUNT(*) > 1)) AS multi_version_keys,
        (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category) WHERE ProductCategoryID IS NOT NULL)
          - (SELECT COUNT(DISTINCT ProductCategoryID) FROM product_category) AS extra_versions
