-- Dates whose completed revenue is more than three trailing standard deviations from the trailing mean.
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
daily AS (SELECT CAST(OrderDate AS DATE) AS order_date, SUM(LineTotal) AS total_revenue FROM c GROUP BY 1),
t AS (SELECT *, COUNT(total_revenue) OVER w AS n, AVG(total_revenue::DOUBLE) OVER w AS m,
             STDDEV_SAMP(total_revenue::DOUBLE) OVER w AS sd FROM daily
      WINDOW w AS (ORDER BY order_date ASC NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT order_date, total_revenue, CASE WHEN n >= 7 THEN m END AS trailing_mean,
             CASE WHEN n >= 7 THEN sd END AS trailing_stddev FROM t)
SELECT *, CASE WHEN trailing_stddev IS NOT NULL AND trailing_stddev != 0
               THEN (total_revenue::DOUBLE - trailing_mean) / trailing_stddev END AS z_score,
    COALESCE(abs(CASE WHEN trailing_stddev IS NOT NULL AND trailing_stddev != 0
               THEN (total_revenue::DOUBLE - trailing_mean) / trailing_stddev END) > 3, FALSE) AS is_anomaly
FROM z
