-- Support, confidence and lift of product pairs bought together in at least 20 orders.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), bk AS (SELECT DISTINCT SalesOrderID, ProductID FROM s WHERE ProductID IS NOT NULL),
n AS (SELECT COUNT(DISTINCT SalesOrderID)::DOUBLE AS n FROM bk),
one AS (SELECT ProductID, COUNT(*) AS c FROM bk GROUP BY ProductID),
pairs AS (SELECT a.ProductID AS product_a, b.ProductID AS product_b, COUNT(*) AS pair_orders
          FROM bk a JOIN bk b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID
          GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT product_a, product_b, pair_orders, pair_orders / n.n AS support,
    pair_orders::DOUBLE / oa.c AS confidence_a_to_b, pair_orders::DOUBLE / ob.c AS confidence_b_to_a,
    (pair_orders / n.n) / ((oa.c / n.n) * (ob.c / n.n)) AS lift
FROM pairs, n, one oa, one ob WHERE oa.ProductID = product_a AND ob.ProductID = product_b
