-- Completed orders outside 1.5 interquartile ranges of their channel's quartiles.
WITH h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS rn
        FROM sales_order_header
        WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL) t
    WHERE rn = 1),
x AS (SELECT SalesOrderID, TotalDue, CASE WHEN OnlineOrderFlag THEN 'Online' ELSE 'Offline' END AS order_channel
      FROM h WHERE Status = 5 AND ShipDate IS NOT NULL),
q AS (SELECT order_channel, quantile_cont(TotalDue::DOUBLE, 0.25) AS q1,
             quantile_cont(TotalDue::DOUBLE, 0.75) AS q3 FROM x GROUP BY order_channel),
y AS (SELECT x.*, q.q1, q.q3 FROM x JOIN q USING (order_channel))
SELECT SalesOrderID AS sales_order_id, order_channel, TotalDue AS total_due, q1, q3,
    CASE WHEN TotalDue < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS direction
FROM y WHERE TotalDue < q1 - 1.5 * (q3 - q1) OR TotalDue > q3 + 1.5 * (q3 - q1)
