-- Top ten customers by lifetime value within each sales territory.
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
    FROM sales_customer sc LEFT JOIN r ON sc.CustomerID = r.customer_id)
,
t AS (SELECT cr.customer_id, sc.TerritoryID AS territory_id, cr.lifetime_value, cr.total_orders,
             row_number() OVER (PARTITION BY sc.TerritoryID ORDER BY cr.lifetime_value DESC, cr.customer_id) AS rank
      FROM cr JOIN sales_customer sc ON sc.CustomerID = cr.customer_id WHERE cr.lifetime_value > 0)
SELECT territory_id, rank::INTEGER AS rank, customer_id, lifetime_value, total_orders FROM t WHERE rank <= 10
