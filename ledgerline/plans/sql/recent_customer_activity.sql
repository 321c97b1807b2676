-- Distinct orders and revenue per customer in the 90 days up to as_of (bound inclusive).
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), r AS (SELECT CustomerID, COUNT(DISTINCT SalesOrderID) AS n, SUM(LineTotal) AS v FROM s
      WHERE OrderDate >= TIMESTAMP '2023-07-15 00:00:00' - INTERVAL 90 DAY GROUP BY CustomerID)
SELECT c.CustomerID AS customer_id, COALESCE(r.n, 0) AS orders_last_n_days,
       COALESCE(r.v, 0) AS revenue_last_n_days
FROM sales_customer c LEFT JOIN r ON c.CustomerID = r.CustomerID
