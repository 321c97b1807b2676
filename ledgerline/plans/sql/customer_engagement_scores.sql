-- Orders per month, completion rate, engagement, churn risk, value rating, diversity.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), r AS (
    SELECT CustomerID AS customer_id,
        COUNT(DISTINCT SalesOrderID) AS total_orders,
        COUNT(DISTINCT SalesOrderDetailID) AS total_line_items,
        COUNT(DISTINCT ProductID) AS unique_products_purchased,
        SUM(LineTotal) AS lifetime_value,
        AVG(LineTotal::DOUBLE) AS avg_line_item_value,
        SUM(TotalDue)::DOUBLE / COUNT(DISTINCT SalesOrderID) AS avg_order_value,
        MAX(TotalDue) AS largest_order_value,
        SUM(OrderQty)::BIGINT AS total_units_purchased,
        AVG(CASE WHEN UnitPrice > 0 THEN UnitPriceDiscount::DOUBLE / UnitPrice::DOUBLE * 100 ELSE 0 END)
            AS avg_discount_percentage,
        SUM(UnitPrice * OrderQty - LineTotal) AS total_discount_received,
        MIN(OrderDate) AS first_order_date, MAX(OrderDate) AS last_order_date,
        COUNT(*) FILTER (WHERE OnlineOrderFlag) AS online_lines,
        COUNT(*) FILTER (WHERE NOT OnlineOrderFlag) AS offline_lines,
        COUNT(*) FILTER (WHERE Status = 5 AND ShipDate IS NOT NULL) AS completed_lines,
        COUNT(*) FILTER (WHERE Status IN (4, 6)) AS cancelled_lines
    FROM s GROUP BY CustomerID),
cr AS (
    SELECT sc.CustomerID AS customer_id, r.customer_id IS NOT NULL AS has_lines,
        COALESCE(r.total_orders, 0) AS total_orders,
        COALESCE(r.total_line_items, 0) AS total_line_items,
        COALESCE(r.unique_products_purchased, 0) AS unique_products_purchased,
        COALESCE(r.lifetime_value, 0) AS lifetime_value,
        COALESCE(r.avg_line_item_value, 0) AS avg_line_item_value,
        COALESCE(r.avg_order_value, 0) AS avg_order_value,
        COALESCE(r.largest_order_value, 0) AS largest_order_value,
        COALESCE(r.total_units_purchased, 0) AS total_units_purchased,
        COALESCE(r.avg_discount_percentage, 0) AS avg_discount_percentage,
        COALESCE(r.total_discount_received, 0) AS total_discount_received,
        r.first_order_date, r.last_order_date,
        COALESCE(datediff('day', CAST(r.first_order_date AS DATE), CAST(r.last_order_date AS DATE)), 0)::INTEGER
            AS customer_tenure_days,
        COALESCE(r.online_lines, 0) AS online_lines, COALESCE(r.offline_lines, 0) AS offline_lines,
        COALESCE(r.completed_lines, 0) AS completed_lines,
        COALESCE(r.cancelled_lines, 0) AS cancelled_lines
    FROM sales_customer sc LEFT JOIN r ON sc.CustomerID = r.customer_id), seg AS (
    SELECT cr.*,
        CASE WHEN has_lines THEN datediff('day', CAST(last_order_date AS DATE), CAST(TIMESTAMP '2023-07-15 00:00:00' AS DATE)) END::INTEGER AS R,
        datediff('day', CAST(first_order_date AS DATE), CAST(TIMESTAMP '2023-07-15 00:00:00' AS DATE)) AS first_age
    FROM cr),
seg2 AS (
    SELECT *,
        CASE
            WHEN R <= 90 AND total_orders > 10 AND lifetime_value >= 20000 THEN 'VIP'
            WHEN R <= 30 AND total_orders >= 5 AND lifetime_value >= 5000 THEN 'Champion'
            WHEN total_orders >= 5 AND lifetime_value >= 5000 THEN 'Loyal'
            WHEN R <= 90 AND total_orders >= 2 AND lifetime_value >= 1000 THEN 'Potential Loyalist'
            WHEN first_age <= 90 AND total_orders = 1 THEN 'New Customer'
            WHEN R BETWEEN 91 AND 180 AND total_orders >= 3 THEN 'At Risk'
            WHEN R > 180 AND total_orders >= 3 THEN 'Lost'
            WHEN R > 180 AND total_orders <= 2 THEN 'Hibernating'
            WHEN NOT has_lines THEN 'Prospect'
            ELSE 'Other' END AS customer_segment
    FROM seg),
e AS (
    SELECT *,
        CASE WHEN customer_tenure_days > 30 THEN total_orders / (customer_tenure_days / 30.0) ELSE 0 END AS opm,
        CASE WHEN total_orders > 0 THEN completed_lines::DOUBLE / total_orders * 100 ELSE 0 END AS ocr
    FROM seg2)
SELECT customer_id, customer_segment, opm::DOUBLE AS orders_per_month, ocr AS order_completion_rate,
    CASE WHEN NOT has_lines THEN 0.0 ELSE LEAST(100.0,
        (CASE WHEN R <= 30 THEN 40 WHEN R <= 90 THEN 30 WHEN R <= 180 THEN 15 ELSE 5 END)
        + (CASE WHEN opm >= 2 THEN 30 WHEN opm >= 1 THEN 20 WHEN opm >= 0.5 THEN 10 ELSE 5 END)
        + 0.3 * ocr) END AS engagement_score,
    CASE WHEN customer_segment = 'Lost' THEN 90 WHEN customer_segment = 'At Risk' THEN 70
         WHEN customer_segment = 'Hibernating' THEN 60 WHEN R > 180 THEN 50 WHEN R > 90 THEN 30
         WHEN ocr < 50 THEN 40 ELSE 10 END AS churn_risk_score,
    CASE WHEN lifetime_value >= 50000 THEN 5 WHEN lifetime_value >= 20000 THEN 4
         WHEN lifetime_value >= 5000 THEN 3 WHEN lifetime_value >= 1000 THEN 2 ELSE 1 END
        AS customer_value_rating,
    CASE WHEN total_orders > 0 THEN unique_products_purchased::DOUBLE / total_line_items * 100 ELSE 0 END
        AS product_diversity_score
FROM e
