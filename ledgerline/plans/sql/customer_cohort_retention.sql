-- Monthly first-order cohorts and how many order again in each later month.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), x AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS m FROM s
      WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL),
f AS (SELECT CustomerID, MIN(m) AS cohort_month FROM x GROUP BY CustomerID),
z AS (SELECT f.cohort_month, datediff('month', f.cohort_month, x.m)::INTEGER AS months_since_first,
             COUNT(*) AS active_customers FROM x JOIN f USING (CustomerID) GROUP BY 1, 2),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT z.cohort_month, z.months_since_first, sz.cohort_size, z.active_customers,
       z.active_customers::DOUBLE / sz.cohort_size * 100 AS retention_percentage
FROM z JOIN sz USING (cohort_month)
