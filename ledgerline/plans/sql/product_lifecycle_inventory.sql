-- Lifecycle stage, inventory movement, stock health and days of inventory per product.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), p AS (SELECT * FROM product WHERE ProductID > 0 AND Name IS NOT NULL),
pr AS (
    SELECT ProductID AS product_id,
        COUNT(DISTINCT SalesOrderID) AS total_orders, COUNT(DISTINCT CustomerID) AS unique_customers,
        COUNT(DISTINCT SalesOrderDetailID) AS total_line_items,
        SUM(OrderQty)::BIGINT AS total_units_sold, trunc(AVG(OrderQty))::INTEGER AS avg_units_per_order,
        MAX(OrderQty)::INTEGER AS max_units_per_order, SUM(LineTotal) AS total_revenue,
        AVG(LineTotal::DOUBLE) AS avg_line_item_revenue, AVG(UnitPrice::DOUBLE) AS avg_price,
        MIN(UnitPrice) AS min_price, MAX(UnitPrice) AS max_price,
        COUNT(*) FILTER (WHERE UnitPriceDiscount > 0) AS discounted_sales_count,
        SUM(UnitPrice * OrderQty - LineTotal) AS total_discount_given,
        MIN(OrderDate) AS first_sale_date, MAX(OrderDate) AS last_sale_date
    FROM s GROUP BY ProductID),
ps AS (
    SELECT p.ProductID AS product_id, pr.product_id IS NOT NULL AS sold, p.ListPrice, p.StandardCost,
        COALESCE(pr.total_orders, 0) AS total_orders, COALESCE(pr.unique_customers, 0) AS unique_customers,
        COALESCE(pr.total_line_items, 0) AS total_line_items,
        COALESCE(pr.total_units_sold, 0) AS total_units_sold,
        COALESCE(pr.avg_units_per_order, 0) AS avg_units_per_order,
        COALESCE(pr.max_units_per_order, 0) AS max_units_per_order,
        COALESCE(pr.total_revenue, 0) AS total_revenue,
        COALESCE(pr.avg_line_item_revenue, 0) AS avg_line_item_revenue,
        COALESCE(pr.avg_price, p.ListPrice::DOUBLE) AS avg_selling_price,
        COALESCE(pr.min_price, p.ListPrice) AS min_selling_price,
        COALESCE(pr.max_price, p.ListPrice) AS max_selling_price,
        CASE WHEN pr.product_id IS NOT NULL AND p.ListPrice > 0
             THEN (pr.avg_price - p.ListPrice::DOUBLE) / p.ListPrice::DOUBLE * 100 ELSE 0 END
            AS avg_price_variance_percentage,
        COALESCE(pr.discounted_sales_count, 0) AS discounted_sales_count,
        COALESCE(pr.total_discount_given, 0) AS total_discount_given,
        pr.first_sale_date, pr.last_sale_date,
        COALESCE(datediff('day', CAST(pr.first_sale_date AS DATE), CAST(pr.last_sale_date AS DATE)), 0)::INTEGER
            AS actual_days_on_sale
    FROM p LEFT JOIN pr ON p.ProductID = pr.product_id)
,
st AS (SELECT ps.*, p.SafetyStockLevel::INTEGER AS safety, p.SellStartDate, p.SellEndDate, p.DiscontinuedDate,
    CASE WHEN p.DiscontinuedDate IS NOT NULL THEN 'Discontinued' WHEN p.SellEndDate < TIMESTAMP '2023-07-15 00:00:00' THEN 'Ended'
         WHEN p.SellStartDate > TIMESTAMP '2023-07-15 00:00:00' THEN 'Not Yet Available' ELSE 'Active' END AS product_status,
    datediff('day', CAST(ps.last_sale_date AS DATE), CAST(TIMESTAMP '2023-07-15 00:00:00' AS DATE))::INTEGER AS idle,
    CASE WHEN ps.actual_days_on_sale > 0 THEN ps.total_units_sold::DOUBLE / ps.actual_days_on_sale ELSE 0 END AS upd
    FROM ps JOIN p ON ps.product_id = p.ProductID),
lc AS (SELECT *,
    CASE WHEN product_status = 'Discontinued' THEN 'Discontinued' WHEN product_status = 'Ended' THEN 'End of Life'
         WHEN NOT sold THEN 'Never Sold' WHEN idle > 180 THEN 'Dormant'
         WHEN datediff('day', CAST(SellStartDate AS DATE), CAST(TIMESTAMP '2023-07-15 00:00:00' AS DATE)) <= 90 THEN 'New Launch'
         WHEN total_orders >= 50 THEN 'Mature' ELSE 'Growing' END AS lifecycle_stage,
    CASE WHEN product_status = 'Discontinued' THEN 'Obsolete'
         WHEN NOT sold AND product_status = 'Active' THEN 'Dead Stock' WHEN idle > 180 THEN 'Slow Moving'
         WHEN actual_days_on_sale > 0 AND total_units_sold::DOUBLE / actual_days_on_sale >= 10 THEN 'Fast Moving'
         ELSE 'Normal' END AS movement,
    CASE WHEN safety > 0 AND upd > 0 THEN safety / upd END AS doi
    FROM st)
SELECT product_id, product_status, idle AS days_since_last_sale, upd AS units_per_day, lifecycle_stage,
    movement AS inventory_movement_category,
    CASE WHEN movement IN ('Dead Stock', 'Obsolete') THEN 'Critical'
         WHEN movement = 'Slow Moving' OR lifecycle_stage = 'Dormant' THEN 'Warning'
         WHEN movement = 'Fast Moving' THEN 'Healthy' ELSE 'Normal' END AS stock_health,
    doi AS estimated_days_of_inventory
FROM lc
