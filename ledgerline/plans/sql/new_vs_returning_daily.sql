-- First-time versus returning customers and their revenue per order date.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), x AS (SELECT CustomerID, CAST(OrderDate AS DATE) AS d, LineTotal FROM s
      WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL),
f AS (SELECT CustomerID, MIN(d) AS first_day FROM x GROUP BY CustomerID)
SELECT x.d AS order_date,
    COUNT(DISTINCT CASE WHEN x.d = f.first_day THEN x.CustomerID END) AS new_customers,
    COUNT(DISTINCT CASE WHEN x.d > f.first_day THEN x.CustomerID END) AS returning_customers,
    COALESCE(SUM(CASE WHEN x.d = f.first_day THEN x.LineTotal END), 0) AS new_revenue,
    COALESCE(SUM(CASE WHEN x.d > f.first_day THEN x.LineTotal END), 0) AS returning_revenue
FROM x JOIN f USING (CustomerID) GROUP BY x.d
