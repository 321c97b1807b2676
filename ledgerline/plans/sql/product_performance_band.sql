-- Orders, units, revenue, revenue per unit and a performance band per product over bronze lines.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), p AS (SELECT p.ProductID, c.Name AS category_name FROM product p
      LEFT JOIN product_subcategory s ON p.ProductSubcategoryID = s.ProductSubcategoryID
      LEFT JOIN product_category c ON s.ProductCategoryID = c.ProductCategoryID
      WHERE p.ProductID > 0 AND p.Name IS NOT NULL),
a AS (SELECT ProductID, COUNT(DISTINCT SalesOrderID) AS o, SUM(OrderQty)::BIGINT AS q, SUM(LineTotal) AS r,
             AVG(LineTotal::DOUBLE) AS avg_sale_amount, MAX(OrderDate) AS last_sold_date FROM b GROUP BY ProductID)
SELECT p.ProductID AS product_id, p.category_name, COALESCE(a.o, 0) AS total_orders, a.q AS total_quantity_sold,
    a.r AS total_revenue, a.avg_sale_amount, a.last_sold_date,
    CASE WHEN a.q > 0 THEN a.r::DOUBLE / a.q END AS revenue_per_unit,
    CASE WHEN a.r >= 50000 THEN 'High Performer' WHEN a.r >= 10000 THEN 'Medium Performer'
         WHEN a.r > 0 THEN 'Low Performer' ELSE 'No Sales' END AS performance_category
FROM p LEFT JOIN a ON a.ProductID = p.ProductID
