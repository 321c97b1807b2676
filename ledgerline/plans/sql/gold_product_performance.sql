-- The product mart: prices, profit, scores, lifecycle, stock health and recommendations.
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
    FROM st),
sc AS (SELECT *, total_revenue - StandardCost * total_units_sold AS profit,
    CASE WHEN total_revenue > 0 THEN
        CASE WHEN (total_revenue - StandardCost * total_units_sold) * 100 >= total_revenue * 50 THEN 5
             WHEN (total_revenue - StandardCost * total_units_sold) * 100 >= total_revenue * 40 THEN 4
             WHEN (total_revenue - StandardCost * total_units_sold) * 100 >= total_revenue * 30 THEN 3
             WHEN (total_revenue - StandardCost * total_units_sold) * 100 >= total_revenue * 20 THEN 2 ELSE 1 END
    ELSE CASE WHEN ListPrice > 0 AND (ListPrice - StandardCost) * 100 >= ListPrice * 50 THEN 5
              WHEN ListPrice > 0 AND (ListPrice - StandardCost) * 100 >= ListPrice * 40 THEN 4
              WHEN ListPrice > 0 AND (ListPrice - StandardCost) * 100 >= ListPrice * 30 THEN 3
              WHEN ListPrice > 0 AND (ListPrice - StandardCost) * 100 >= ListPrice * 20 THEN 2 ELSE 1 END END
        AS rating,
    LEAST(100,
        (CASE WHEN total_revenue >= 200000 THEN 50 WHEN total_revenue >= 50000 THEN 40
              WHEN total_revenue >= 10000 THEN 25 WHEN total_revenue > 0 THEN 10 ELSE 0 END)
      + (CASE WHEN total_units_sold >= 1000 THEN 30 WHEN total_units_sold >= 500 THEN 20
              WHEN total_units_sold >= 100 THEN 10 ELSE 5 END)
      + (CASE WHEN unique_customers >= 100 THEN 20 WHEN unique_customers >= 50 THEN 15
              WHEN unique_customers >= 10 THEN 8 ELSE 3 END)) AS score,
    CASE WHEN total_line_items > 0 THEN discounted_sales_count::DOUBLE / total_line_items * 100 ELSE 0 END AS freq
    FROM lc),
ex AS (SELECT ProductID AS pid, AVG(CASE WHEN UnitPrice > 0 THEN UnitPriceDiscount::DOUBLE / UnitPrice::DOUBLE * 100 ELSE 0 END) AS adp,
        COUNT(*) FILTER (WHERE LineTotal >= 1000) AS hv, COUNT(*) FILTER (WHERE LineTotal >= 500 AND LineTotal < 1000) AS mv,
        COUNT(*) FILTER (WHERE LineTotal >= 100 AND LineTotal < 500) AS lv FROM s GROUP BY ProductID),
names AS (SELECT p.ProductID AS pid, p.ProductNumber, p.Name, c.Name AS category_name, sc.Name AS subcategory_name,
        p.Color, p.Size, p.ReorderPoint::INTEGER AS reorder_point,
        CASE WHEN p.MakeFlag IS NULL THEN 'Unknown' WHEN p.MakeFlag THEN 'Manufactured' ELSE 'Purchased' END AS make_description,
        CASE WHEN p.FinishedGoodsFlag IS NULL THEN 'Unknown' WHEN p.FinishedGoodsFlag THEN 'Salable' ELSE 'Not Salable' END
            AS finished_goods_description
    FROM product p LEFT JOIN product_subcategory sc ON p.ProductSubcategoryID = sc.ProductSubcategoryID
    LEFT JOIN product_category c ON sc.ProductCategoryID = c.ProductCategoryID),
g AS (SELECT sc.*, n.*, COALESCE(ex.adp, 0) AS adp, COALESCE(ex.hv, 0) AS hv, COALESCE(ex.mv, 0) AS mv, COALESCE(ex.lv, 0) AS lv,
        CASE WHEN unique_customers > 0 THEN total_orders::DOUBLE / unique_customers ELSE 0 END AS opc,
        CASE WHEN actual_days_on_sale > 0 THEN total_revenue::DOUBLE / actual_days_on_sale ELSE 0 END AS rpd,
        CASE WHEN total_revenue = 0 THEN 'No Revenue' WHEN total_revenue < 10000 THEN 'Low Revenue'
             WHEN total_revenue < 50000 THEN 'Medium Revenue' WHEN total_revenue < 200000 THEN 'High Revenue'
             ELSE 'Top Revenue' END AS rt
      FROM sc JOIN names n ON n.pid = sc.product_id LEFT JOIN ex ON ex.pid = sc.product_id)
SELECT product_id, ProductNumber AS product_number, Name AS product_name, category_name, subcategory_name,
    Color AS color, Size AS size, product_status, make_description, finished_goods_description,
    ListPrice AS list_price, StandardCost AS standard_cost, avg_selling_price, min_selling_price, max_selling_price,
    avg_price_variance_percentage,
    CASE WHEN ListPrice >= 2000 THEN 'Premium' WHEN ListPrice >= 500 THEN 'Mid-Range' WHEN ListPrice >= 100 THEN 'Value'
         ELSE 'Budget' END AS price_segment,
    ListPrice - StandardCost AS profit_margin,
    CASE WHEN ListPrice > 0 THEN (ListPrice - StandardCost)::DOUBLE / ListPrice::DOUBLE * 100 ELSE 0 END
        AS profit_margin_percentage,
    CASE WHEN total_revenue > 0 THEN profit::DOUBLE / total_revenue::DOUBLE * 100
         ELSE CASE WHEN ListPrice > 0 THEN (ListPrice - StandardCost)::DOUBLE / ListPrice::DOUBLE * 100 ELSE 0 END END
        AS actual_profit_margin_percentage,
    profit AS total_profit,
    CASE WHEN total_units_sold > 0 THEN profit::DOUBLE / total_units_sold ELSE (ListPrice - StandardCost)::DOUBLE END
        AS avg_profit_per_unit,
    rating AS profitability_rating, total_orders, unique_customers, total_units_sold, total_revenue,
    avg_line_item_revenue, score AS sales_performance_score,
    CASE WHEN total_orders >= 100 AND unique_customers >= 50 THEN 'Best Seller'
         WHEN total_orders >= 50 AND unique_customers >= 25 THEN 'Popular' WHEN total_orders >= 10 THEN 'Moderate'
         WHEN total_orders > 0 THEN 'Low Demand' ELSE 'No Sales' END AS popularity_tier,
    rt AS revenue_tier,
    CASE WHEN hv > mv + lv THEN 'Premium Product' WHEN lv > hv + mv THEN 'Volume Product' ELSE 'Balanced Product' END
        AS value_mix_classification,
    lifecycle_stage,
    CASE WHEN rt IN ('Top Revenue', 'High Revenue') THEN 'A' WHEN rt = 'Medium Revenue' THEN 'B' ELSE 'C' END
        AS abc_classification,
    upd AS units_per_day, rpd AS revenue_per_day, actual_days_on_sale, idle AS days_since_last_sale,
    CASE WHEN upd >= 10 THEN 'Very Fast' WHEN upd >= 5 THEN 'Fast' WHEN upd >= 1 THEN 'Moderate' WHEN upd > 0 THEN 'Slow'
         ELSE 'No Movement' END AS velocity_category,
    freq AS discount_frequency_percentage, adp AS avg_discount_percentage, total_discount_given,
    CASE WHEN discounted_sales_count = 0 THEN 'Never Discounted'
         WHEN discounted_sales_count::DOUBLE / total_line_items < 0.25 THEN 'Rarely Discounted'
         WHEN discounted_sales_count::DOUBLE / total_line_items < 0.75 THEN 'Sometimes Discounted'
         ELSE 'Frequently Discounted' END AS discount_pattern,
    CASE WHEN total_revenue > 0 THEN total_discount_given::DOUBLE / total_revenue::DOUBLE * 100 ELSE 0 END
        AS discount_impact_on_revenue,
    CASE WHEN unique_customers >= 100 THEN 'Wide Reach' WHEN unique_customers >= 25 THEN 'Moderate Reach'
         WHEN unique_customers > 0 THEN 'Limited Reach' ELSE 'No Reach' END AS customer_reach,
    opc AS orders_per_customer,
    CASE WHEN opc >= 3 THEN 'High Loyalty' WHEN opc >= 2 THEN 'Repeat Purchases' WHEN opc > 1 THEN 'Some Repeat'
         ELSE 'Single Purchase' END AS customer_loyalty_pattern,
    movement AS inventory_movement_category, safety AS safety_stock_level, reorder_point,
    first_sale_date, last_sale_date, SellStartDate AS sell_start_date, SellEndDate AS sell_end_date,
    TIMESTAMP '2023-07-15 00:00:00' AS created_at,
    CASE WHEN movement IN ('Dead Stock', 'Obsolete') THEN 'Critical'
         WHEN movement = 'Slow Moving' OR lifecycle_stage = 'Dormant' THEN 'Warning'
         WHEN movement = 'Fast Moving' THEN 'Healthy' ELSE 'Normal' END AS stock_health,
    doi AS estimated_days_of_inventory,
    CASE WHEN score >= 70 AND rating >= 4 THEN 'Invest & Promote'
         WHEN score >= 50 AND rating >= 3 THEN 'Maintain & Optimize'
         WHEN score < 50 AND rating >= 4 AND lifecycle_stage IN ('New Launch', 'Growing') THEN 'Test & Learn'
         WHEN score < 30 AND rating <= 2 THEN 'Discontinue or Clearance'
         WHEN lifecycle_stage = 'Dormant' OR movement = 'Slow Moving' THEN 'Markdown or Exit'
         WHEN lifecycle_stage = 'Discontinued' OR movement = 'Obsolete' THEN 'Liquidate' ELSE 'Monitor' END
        AS strategic_recommendation,
    CASE WHEN avg_price_variance_percentage < -10 AND freq > 50 THEN 'Reduce List Price'
         WHEN freq > 75 THEN 'Review Pricing Strategy'
         WHEN rating <= 2 AND score < 30 THEN 'Consider Price Increase or Discontinue'
         WHEN score >= 70 AND freq < 25 THEN 'Maintain Current Pricing' ELSE 'Standard Pricing' END
        AS pricing_recommendation,
    CASE WHEN movement = 'Dead Stock' THEN 'Clearance Sale' WHEN movement = 'Slow Moving' THEN 'Promotional Campaign'
         WHEN movement = 'Fast Moving' AND COALESCE(doi, 999) < 7 THEN 'Increase Stock Level'
         WHEN lifecycle_stage = 'Dormant' THEN 'Stop Reordering' ELSE 'Normal Operations' END AS inventory_action,
    (4 * score + 60 * rating + 3 * CASE WHEN lifecycle_stage IN ('Mature', 'Growing') THEN 30
        WHEN lifecycle_stage = 'New Launch' THEN 20 WHEN lifecycle_stage = 'Dormant' THEN 5 ELSE 15 END) / 10.0
        AS product_health_score,
    CASE WHEN score >= 70 OR movement IN ('Dead Stock', 'Slow Moving') THEN 1
         WHEN lifecycle_stage = 'New Launch' OR rating <= 2 THEN 2 ELSE 3 END AS management_priority
FROM g
