-- Completed revenue per order date with year-to-date sums, row lags and moving averages.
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
                 SUM(LineTotal) AS total_revenue FROM c GROUP BY 1),
t AS (
    SELECT order_date, total_orders, total_revenue,
        SUM(total_revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue,
        SUM(total_orders) OVER (PARTITION BY year(order_date) ORDER BY order_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS ytd_orders,
        LAG(total_revenue, 1) OVER (ORDER BY order_date ASC NULLS FIRST) AS prev_day_revenue,
        LAG(total_orders, 1) OVER (ORDER BY order_date ASC NULLS FIRST) AS prev_day_orders,
        LAG(total_revenue, 7) OVER (ORDER BY order_date ASC NULLS FIRST) AS prev_week_revenue,
        LAG(total_orders, 7) OVER (ORDER BY order_date ASC NULLS FIRST) AS prev_week_orders,
        AVG(total_revenue::DOUBLE) OVER (ORDER BY order_date ASC NULLS FIRST
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d_revenue,
        AVG(total_revenue::DOUBLE) OVER (ORDER BY order_date ASC NULLS FIRST
            ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg_30d_revenue
    FROM daily)
SELECT *,
    CASE WHEN prev_day_revenue > 0 THEN (total_revenue - prev_day_revenue)::DOUBLE / prev_day_revenue::DOUBLE * 100 END
        AS revenue_growth_dod_percentage,
    CASE WHEN prev_week_revenue > 0 THEN (total_revenue - prev_week_revenue)::DOUBLE / prev_week_revenue::DOUBLE * 100 END
        AS revenue_growth_wow_percentage,
    CASE WHEN moving_avg_7d_revenue > 0 THEN (total_revenue::DOUBLE - moving_avg_7d_revenue) / moving_avg_7d_revenue * 100 END
        AS variance_from_7d_avg_percentage
FROM t
