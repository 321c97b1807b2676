-- Changes in each product's daily highest unit price per channel.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), dp AS (SELECT ProductID AS product_id, CASE WHEN OnlineOrderFlag THEN 'Online' ELSE 'Offline' END AS order_channel,
             CAST(OrderDate AS DATE) AS order_date, MAX(UnitPrice) AS day_price FROM s WHERE OrderDate IS NOT NULL
      GROUP BY 1, 2, 3),
l AS (SELECT *, LAG(day_price) OVER (PARTITION BY product_id, order_channel ORDER BY order_date) AS previous_price FROM dp)
SELECT product_id, order_channel, order_date, day_price, previous_price,
    CASE WHEN previous_price != 0 THEN (day_price - previous_price)::DOUBLE / previous_price::DOUBLE * 100 END
        AS change_percentage
FROM l WHERE previous_price IS NOT NULL AND day_price != previous_price
