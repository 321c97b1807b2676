-- Per order date over completed lines: distinct counts, sums, channel mix, punctuality.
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
    COUNT(DISTINCT SalesOrderID) AS total_orders,
    COUNT(DISTINCT SalesOrderDetailID) AS total_line_items,
    COUNT(DISTINCT CustomerID) AS unique_customers,
    COUNT(DISTINCT ProductID) AS unique_products_sold,
    COUNT(DISTINCT TerritoryID) AS territories_with_sales,
    SUM(UnitPrice * OrderQty) AS total_gross_revenue,
    SUM(UnitPrice * OrderQty - LineTotal) AS total_discounts_given,
    SUM(TaxAmt) AS total_tax_collected,
    SUM(CASE WHEN OnlineOrderFlag THEN LineTotal ELSE 0 END) AS online_revenue,
    SUM(CASE WHEN NOT OnlineOrderFlag THEN LineTotal ELSE 0 END) AS offline_revenue,
    COUNT(*) FILTER (WHERE OnlineOrderFlag) AS online_line_count,
    COUNT(*) FILTER (WHERE NOT OnlineOrderFlag) AS offline_line_count,
    CASE WHEN SUM(LineTotal) > 0 THEN SUM(CASE WHEN OnlineOrderFlag THEN LineTotal ELSE 0 END)::DOUBLE
         / SUM(LineTotal)::DOUBLE * 100 END AS online_revenue_percentage,
    COUNT(*) FILTER (WHERE ShipDate <= DueDate) AS on_time_shipments,
    COUNT(*) FILTER (WHERE ShipDate > DueDate) AS late_shipments,
    CASE WHEN COUNT(*) FILTER (WHERE ShipDate <= DueDate OR ShipDate > DueDate) > 0 THEN
        (COUNT(*) FILTER (WHERE ShipDate <= DueDate))::DOUBLE
        / (COUNT(*) FILTER (WHERE ShipDate <= DueDate OR ShipDate > DueDate)) * 100 END
        AS on_time_delivery_rate,
    trunc(AVG(datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE))))::INTEGER AS avg_days_to_ship
FROM c GROUP BY 1
