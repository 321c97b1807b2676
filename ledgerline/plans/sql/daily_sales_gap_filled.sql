-- Completed revenue and orders for every date from the first to the last completed order date.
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
daily AS (SELECT CAST(OrderDate AS DATE) AS order_date, COUNT(DISTINCT SalesOrderID) AS total_orders,
                 SUM(LineTotal) AS total_revenue FROM c WHERE OrderDate IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
          FROM daily)
SELECT spine.order_date, COALESCE(total_orders, 0) AS total_orders, COALESCE(total_revenue, 0) AS total_revenue,
    COALESCE(total_orders, 0) > 0 AS has_sales
FROM spine LEFT JOIN daily USING (order_date)
