-- Per order date over completed lines: discount penetration, order tiers and value bands.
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
x AS (SELECT *, CASE WHEN TotalDue >= 5000 THEN 'Enterprise' WHEN TotalDue >= 2000 THEN 'High Value'
                     WHEN TotalDue >= 500 THEN 'Medium Value' ELSE 'Standard' END AS tier
      FROM c)
SELECT CAST(OrderDate AS DATE) AS order_date,
    COUNT(*) FILTER (WHERE UnitPriceDiscount > 0) AS discounted_line_items,
    COUNT(*) FILTER (WHERE UnitPriceDiscount = 0) AS full_price_line_items,
    (COUNT(*) FILTER (WHERE UnitPriceDiscount > 0))::DOUBLE / COUNT(*) * 100 AS discount_penetration_rate,
    AVG(CASE WHEN UnitPriceDiscount > 0 THEN
        CASE WHEN UnitPrice > 0 THEN UnitPriceDiscount::DOUBLE / UnitPrice::DOUBLE * 100 ELSE 0 END END)
        AS avg_discount_percentage,
    CASE WHEN SUM(UnitPrice * OrderQty) > 0 THEN
        (SUM(UnitPrice * OrderQty) - SUM(LineTotal))::DOUBLE / SUM(UnitPrice * OrderQty)::DOUBLE * 100 END
        AS discount_impact_percentage,
    COUNT(*) FILTER (WHERE tier = 'Enterprise') AS enterprise_orders,
    COUNT(*) FILTER (WHERE tier = 'High Value') AS high_value_orders,
    COUNT(*) FILTER (WHERE tier = 'Medium Value') AS medium_value_orders,
    COUNT(*) FILTER (WHERE tier = 'Standard') AS standard_orders,
    SUM(CASE WHEN tier = 'Enterprise' THEN TotalDue ELSE 0 END) AS enterprise_revenue,
    SUM(CASE WHEN tier = 'High Value' THEN TotalDue ELSE 0 END) AS high_value_revenue,
    COUNT(*) FILTER (WHERE LineTotal >= 1000) AS high_value_line_items,
    COUNT(*) FILTER (WHERE LineTotal >= 500 AND LineTotal < 1000) AS medium_value_line_items,
    COUNT(*) FILTER (WHERE LineTotal >= 100 AND LineTotal < 500) AS low_value_line_items
FROM x GROUP BY 1
