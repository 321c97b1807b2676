-- Completed revenue per category and month, online and offline in separate columns.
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
p AS (SELECT p.ProductID, c.Name AS category_name FROM product p
      LEFT JOIN product_subcategory s ON p.ProductSubcategoryID = s.ProductSubcategoryID
      LEFT JOIN product_category c ON s.ProductCategoryID = c.ProductCategoryID
      WHERE p.ProductID > 0 AND p.Name IS NOT NULL)
SELECT p.category_name, CAST(date_trunc('month', c.OrderDate) AS DATE) AS month,
    COALESCE(SUM(c.LineTotal) FILTER (WHERE c.OnlineOrderFlag), 0) AS online_revenue,
    COALESCE(SUM(c.LineTotal) FILTER (WHERE NOT c.OnlineOrderFlag), 0) AS offline_revenue
FROM c LEFT JOIN p ON c.ProductID = p.ProductID
WHERE c.OrderDate IS NOT NULL
GROUP BY 1, 2
