-- Histogram of lines per order by channel.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), o AS (SELECT SalesOrderID, OnlineOrderFlag, COUNT(*) AS line_count, SUM(LineTotal) AS net FROM s
      GROUP BY SalesOrderID, OnlineOrderFlag),
hst AS (SELECT CASE WHEN OnlineOrderFlag THEN 'Online' ELSE 'Offline' END AS order_channel, line_count,
             COUNT(*) AS orders, AVG(net::DOUBLE) AS avg_net_amount FROM o GROUP BY 1, 2)
SELECT *, orders::DOUBLE / SUM(orders) OVER (PARTITION BY order_channel) * 100 AS share_percentage FROM hst
