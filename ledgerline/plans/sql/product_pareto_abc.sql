-- ABC classes by cumulative revenue share (80% and 95% cuts).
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0),
p AS (SELECT * FROM product WHERE ProductID > 0 AND Name IS NOT NULL),
r AS (SELECT p.ProductID AS product_id, COALESCE(SUM(s.LineTotal), 0) AS total_revenue
      FROM p LEFT JOIN s ON p.ProductID = s.ProductID GROUP BY p.ProductID),
x AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, product_id) AS revenue_rank,
             SUM(total_revenue) OVER (ORDER BY total_revenue DESC, product_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             SUM(total_revenue) OVER () AS total FROM r)
SELECT product_id, total_revenue, revenue_rank,
    CASE WHEN total > 0 THEN run::DOUBLE / total::DOUBLE ELSE 0 END AS cumulative_share,
    CASE WHEN total > 0 AND (run - total_revenue) * 100 < total * 80 THEN 'A'
         WHEN total > 0 AND (run - total_revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM x
