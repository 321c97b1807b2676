-- Daily counts, units, revenue statistics and value bands over silver lines of every status.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0)
SELECT CAST(OrderDate AS DATE) AS order_date, COUNT(DISTINCT SalesOrderID) AS total_orders,
    COUNT(DISTINCT CustomerID) AS unique_customers, COUNT(DISTINCT ProductID) AS unique_products,
    SUM(OrderQty)::BIGINT AS total_quantity, SUM(LineTotal) AS total_revenue,
    AVG(LineTotal::DOUBLE) AS avg_line_value, MIN(LineTotal) AS min_line_value, MAX(LineTotal) AS max_line_value,
    COUNT(*) FILTER (WHERE LineTotal >= 1000) AS high_value_lines,
    COUNT(*) FILTER (WHERE LineTotal >= 100 AND LineTotal < 1000) AS medium_value_lines,
    COUNT(*) FILTER (WHERE LineTotal < 100) AS low_value_lines
FROM s GROUP BY 1
