-- Orders, revenue, customers, on-time share and revenue rank per sales person and fiscal year.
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
a AS (SELECT SalesPersonID AS sales_person_id, year(OrderDate + INTERVAL 6 MONTH)::INTEGER AS fiscal_year,
             COUNT(DISTINCT SalesOrderID) AS total_orders, COUNT(DISTINCT CustomerID) AS unique_customers,
             SUM(LineTotal) AS total_revenue,
             (COUNT(*) FILTER (WHERE ShipDate <= DueDate))::DOUBLE / COUNT(*) * 100 AS on_time_percentage
      FROM c WHERE SalesPersonID IS NOT NULL AND OrderDate IS NOT NULL GROUP BY 1, 2)
SELECT a.sales_person_id, a.fiscal_year,
    CASE WHEN p.BusinessEntityID IS NOT NULL THEN COALESCE(p.FirstName, '') || ' ' || COALESCE(p.LastName, '') END
        AS full_name,
    a.total_orders, a.unique_customers, a.total_revenue, a.on_time_percentage,
    row_number() OVER (PARTITION BY a.fiscal_year ORDER BY a.total_revenue DESC, a.sales_person_id)::INTEGER
        AS revenue_rank
FROM a LEFT JOIN person p ON p.BusinessEntityID = a.sales_person_id
