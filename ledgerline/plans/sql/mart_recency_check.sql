-- Fails when the newest completed order date is older than 30 days.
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
n AS (SELECT MAX(CAST(OrderDate AS DATE)) AS newest_order_date FROM c)
SELECT newest_order_date, datediff('day', newest_order_date, CAST(TIMESTAMP '2023-07-15 00:00:00' AS DATE))::INTEGER AS age_days,
    30 AS max_age_days,
    CASE WHEN newest_order_date IS NULL OR datediff('day', newest_order_date, CAST(TIMESTAMP '2023-07-15 00:00:00' AS DATE)) > 30
         THEN 'fail' ELSE 'pass' END AS status
FROM n
