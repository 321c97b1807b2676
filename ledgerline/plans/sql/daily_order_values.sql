-- Per order date over completed lines: order amounts taken once per line, unit statistics.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), c AS (SELECT * FROM s WHERE Status = 5 AND ShipDate IS NOT NULL)
SELECT CAST(OrderDate AS DATE) AS order_date,
    SUM(TaxAmt) AS total_tax_collected, SUM(Freight) AS total_freight_revenue,
    SUM(TotalDue) AS total_revenue_with_tax,
    SUM(TotalDue)::DOUBLE / COUNT(DISTINCT SalesOrderID) AS avg_order_value,
    MAX(TotalDue) AS largest_order_value, MIN(TotalDue) AS smallest_order_value,
    COUNT(DISTINCT SalesOrderDetailID)::DOUBLE / COUNT(DISTINCT SalesOrderID) AS avg_line_items_per_order,
    SUM(OrderQty)::BIGINT AS total_units_sold,
    trunc(AVG(OrderQty))::INTEGER AS avg_units_per_line_item,
    MAX(OrderQty)::INTEGER AS max_units_in_single_line,
    COUNT(*) AS total_rows_aggregated
FROM c GROUP BY 1
