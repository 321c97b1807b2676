-- Median, mean and longest gap between consecutive distinct order dates per repeat customer.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0),
x AS (SELECT DISTINCT CustomerID, CAST(OrderDate AS DATE) AS d FROM s
      WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL),
g AS (SELECT CustomerID, d, datediff('day', LAG(d) OVER (PARTITION BY CustomerID ORDER BY d), d) AS gap FROM x)
SELECT CustomerID AS customer_id, COUNT(*) AS order_days, quantile_cont(gap, 0.5) AS median_gap_days,
       AVG(gap) AS mean_gap_days, MAX(gap)::INTEGER AS max_gap_days
FROM g GROUP BY CustomerID HAVING COUNT(*) >= 2
