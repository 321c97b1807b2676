-- Calendar and fiscal parts, channel detail and shipping per silver line.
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
SELECT SalesOrderID AS sales_order_id, SalesOrderDetailID AS order_detail_id,
    (dayofweek(OrderDate) + 1)::INTEGER AS order_day_of_week,
    CASE WHEN OrderDate IS NULL THEN NULL WHEN dayofweek(OrderDate) IN (0, 6) THEN 0 ELSE 1 END AS is_weekday,
    CASE WHEN OrderDate IS NULL THEN NULL WHEN dayofweek(OrderDate) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    year(OrderDate + INTERVAL 6 MONTH)::INTEGER AS fiscal_year,
    quarter(OrderDate + INTERVAL 6 MONTH)::INTEGER AS fiscal_quarter,
    CASE WHEN OnlineOrderFlag AND SalesPersonID IS NULL THEN 'Direct Online'
         WHEN OnlineOrderFlag THEN 'Assisted Online'
         WHEN NOT OnlineOrderFlag AND SalesPersonID IS NOT NULL THEN 'Sales Person'
         WHEN NOT OnlineOrderFlag THEN 'Walk-in' ELSE 'Unknown' END AS order_channel_detail,
    datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE))::INTEGER AS days_to_ship,
    CASE WHEN ShipDate IS NULL THEN 'Not Shipped' WHEN ShipDate <= DueDate THEN 'On Time'
         WHEN ShipDate > DueDate THEN 'Late' ELSE 'Unknown' END AS shipping_performance,
    CASE WHEN ShipDate > DueDate THEN datediff('day', CAST(DueDate AS DATE), CAST(ShipDate AS DATE)) ELSE 0 END::INTEGER
        AS days_late,
    CASE WHEN ShipDate IS NULL THEN 'Not Shipped'
         WHEN datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE)) IS NULL THEN 'Not Shipped'
         WHEN datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE)) = 0 THEN 'Same Day'
         WHEN datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE)) <= 1 THEN 'Next Day'
         WHEN datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE)) <= 3 THEN 'Express'
         WHEN datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE)) <= 7 THEN 'Standard'
         ELSE 'Slow' END AS shipping_speed_category,
    CASE WHEN Status IN (4, 6) THEN 1 ELSE 0 END AS is_cancelled,
    CASE WHEN Status = 5 AND ShipDate IS NOT NULL THEN 1 ELSE 0 END AS is_completed
FROM s
