-- Completed revenue and units per category, subcategory and month with year-over-year growth.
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
n AS (SELECT p.ProductID, c.Name AS category_name, s.Name AS subcategory_name FROM product p
      LEFT JOIN product_subcategory s ON p.ProductSubcategoryID = s.ProductSubcategoryID
      LEFT JOIN product_category c ON s.ProductCategoryID = c.ProductCategoryID
      WHERE p.ProductID > 0 AND p.Name IS NOT NULL),
m AS (SELECT n.category_name, n.subcategory_name, CAST(date_trunc('month', c.OrderDate) AS DATE) AS month,
             SUM(c.LineTotal) AS total_revenue, SUM(c.OrderQty)::BIGINT AS total_units
      FROM c LEFT JOIN n ON n.ProductID = c.ProductID WHERE c.OrderDate IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.*, pr.total_revenue AS prior_year_revenue,
    CASE WHEN pr.total_revenue > 0 THEN (m.total_revenue - pr.total_revenue)::DOUBLE / pr.total_revenue::DOUBLE * 100 END
        AS yoy_growth_percentage
FROM m LEFT JOIN m pr ON pr.category_name IS NOT DISTINCT FROM m.category_name
    AND pr.subcategory_name IS NOT DISTINCT FROM m.subcategory_name AND pr.month = m.month - INTERVAL 12 MONTH
