-- The daily sales mart: every daily measure, calendar parts and trends over completed lines.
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
x AS (SELECT *, CAST(OrderDate AS DATE) AS od,
        CASE WHEN UnitPrice > 0 THEN UnitPriceDiscount::DOUBLE / UnitPrice::DOUBLE * 100 ELSE 0 END AS dp,
        CASE WHEN TotalDue >= 5000 THEN 'Enterprise' WHEN TotalDue >= 2000 THEN 'High Value'
             WHEN TotalDue >= 500 THEN 'Medium Value' ELSE 'Standard' END AS tier
      FROM c),
m AS (SELECT od AS order_date,
    COUNT(DISTINCT SalesOrderID) AS total_orders, COUNT(DISTINCT SalesOrderDetailID) AS total_line_items,
    COUNT(DISTINCT CustomerID) AS unique_customers, COUNT(DISTINCT ProductID) AS unique_products_sold,
    COUNT(DISTINCT TerritoryID) AS territories_with_sales,
    SUM(LineTotal) AS total_revenue, SUM(UnitPrice * OrderQty) AS total_gross_revenue,
    SUM(UnitPrice * OrderQty - LineTotal) AS total_discounts_given, SUM(TaxAmt) AS total_tax_collected,
    SUM(Freight) AS total_freight_revenue, SUM(TotalDue) AS total_revenue_with_tax,
    AVG(LineTotal::DOUBLE) AS avg_line_item_value, MAX(TotalDue) AS largest_order_value,
    MIN(TotalDue) AS smallest_order_value, SUM(OrderQty)::BIGINT AS total_units_sold,
    trunc(AVG(OrderQty))::INTEGER AS avg_units_per_line_item, MAX(OrderQty)::INTEGER AS max_units_in_single_line,
    COUNT(*) FILTER (WHERE UnitPriceDiscount > 0) AS discounted_line_items,
    COUNT(*) FILTER (WHERE UnitPriceDiscount = 0) AS full_price_line_items,
    AVG(CASE WHEN UnitPriceDiscount > 0 THEN dp END) AS avg_discount_percentage,
    SUM(CASE WHEN OnlineOrderFlag THEN LineTotal ELSE 0 END) AS online_revenue,
    SUM(CASE WHEN NOT OnlineOrderFlag THEN LineTotal ELSE 0 END) AS offline_revenue,
    COUNT(*) FILTER (WHERE OnlineOrderFlag) AS online_orders_count,
    COUNT(*) FILTER (WHERE NOT OnlineOrderFlag) AS offline_orders_count,
    COUNT(*) FILTER (WHERE tier = 'Enterprise') AS enterprise_orders,
    COUNT(*) FILTER (WHERE tier = 'High Value') AS high_value_orders,
    COUNT(*) FILTER (WHERE tier = 'Medium Value') AS medium_value_orders,
    COUNT(*) FILTER (WHERE tier = 'Standard') AS standard_orders,
    SUM(CASE WHEN tier = 'Enterprise' THEN TotalDue ELSE 0 END) AS enterprise_revenue,
    SUM(CASE WHEN tier = 'High Value' THEN TotalDue ELSE 0 END) AS high_value_revenue,
    COUNT(*) FILTER (WHERE ShipDate <= DueDate) AS on_time_shipments,
    COUNT(*) FILTER (WHERE ShipDate > DueDate) AS late_shipments,
    COUNT(*) FILTER (WHERE ShipDate IS NULL) AS unshipped_orders,
    trunc(AVG(datediff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE))))::INTEGER AS avg_days_to_ship,
    COUNT(*) FILTER (WHERE LineTotal >= 1000) AS high_value_line_items,
    COUNT(*) FILTER (WHERE LineTotal >= 500 AND LineTotal < 1000) AS medium_value_line_items,
    COUNT(*) FILTER (WHERE LineTotal >= 100 AND LineTotal < 500) AS low_value_line_items,
    COUNT(*) AS total_rows_aggregated
    FROM x GROUP BY od),
t AS (SELECT *,
    SUM(total_revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue,
    SUM(total_orders) OVER (PARTITION BY year(order_date) ORDER BY order_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS ytd_orders,
    LAG(total_revenue, 1) OVER (ORDER BY order_date ASC NULLS FIRST) AS prev_day_revenue,
    LAG(total_orders, 1) OVER (ORDER BY order_date ASC NULLS FIRST) AS prev_day_orders,
    LAG(total_revenue, 7) OVER (ORDER BY order_date ASC NULLS FIRST) AS prev_week_revenue,
    LAG(total_orders, 7) OVER (ORDER BY order_date ASC NULLS FIRST) AS prev_week_orders,
    AVG(total_revenue::DOUBLE) OVER (ORDER BY order_date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
        AS moving_avg_7d_revenue,
    AVG(total_revenue::DOUBLE) OVER (ORDER BY order_date ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
        AS moving_avg_30d_revenue
    FROM m)
SELECT order_date, year(order_date)::INTEGER AS order_year, quarter(order_date)::INTEGER AS order_quarter,
    month(order_date)::INTEGER AS order_month, monthname(order_date) AS order_month_name,
    (dayofweek(order_date) + 1)::INTEGER AS order_day_of_week, dayname(order_date) AS order_day_name,
    year(order_date + INTERVAL 6 MONTH)::INTEGER AS fiscal_year,
    quarter(order_date + INTERVAL 6 MONTH)::INTEGER AS fiscal_quarter,
    CASE WHEN order_date IS NULL THEN NULL WHEN dayofweek(order_date) IN (0, 6) THEN 0 ELSE 1 END AS is_weekday,
    CASE WHEN order_date IS NULL THEN NULL WHEN dayofweek(order_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    total_orders, total_line_items, unique_customers, unique_products_sold, territories_with_sales,
    CASE WHEN total_orders > 0 THEN total_line_items::DOUBLE / total_orders END AS avg_line_items_per_order,
    total_revenue, total_gross_revenue, total_discounts_given, total_tax_collected, total_freight_revenue,
    total_revenue_with_tax, avg_line_item_value,
    CASE WHEN total_orders > 0 THEN total_revenue_with_tax::DOUBLE / total_orders END AS avg_order_value,
    largest_order_value, smallest_order_value, total_units_sold, avg_units_per_line_item,
    max_units_in_single_line, discounted_line_items, full_price_line_items,
    discounted_line_items::DOUBLE / total_rows_aggregated * 100 AS discount_penetration_rate,
    avg_discount_percentage,
    CASE WHEN total_gross_revenue > 0 THEN (total_gross_revenue - total_revenue)::DOUBLE
         / total_gross_revenue::DOUBLE * 100 END AS discount_impact_percentage,
    online_revenue, offline_revenue, online_orders_count, offline_orders_count,
    CASE WHEN total_revenue > 0 THEN online_revenue::DOUBLE / total_revenue::DOUBLE * 100 END
        AS online_revenue_percentage,
    enterprise_orders, high_value_orders, medium_value_orders, standard_orders, enterprise_revenue,
    high_value_revenue, on_time_shipments, late_shipments, unshipped_orders,
    CASE WHEN on_time_shipments + late_shipments > 0 THEN on_time_shipments::DOUBLE
         / (on_time_shipments + late_shipments) * 100 END AS on_time_delivery_rate,
    avg_days_to_ship, high_value_line_items, medium_value_line_items, low_value_line_items,
    total_rows_aggregated, TIMESTAMP '2023-07-15 00:00:00' AS created_at, ytd_revenue, ytd_orders,
    prev_day_revenue, prev_day_orders, prev_week_revenue, prev_week_orders, moving_avg_7d_revenue,
    moving_avg_30d_revenue,
    CASE WHEN prev_day_revenue > 0 THEN (total_revenue - prev_day_revenue)::DOUBLE / prev_day_revenue::DOUBLE * 100 END
        AS revenue_growth_dod_percentage,
    CASE WHEN prev_week_revenue > 0 THEN (total_revenue - prev_week_revenue)::DOUBLE / prev_week_revenue::DOUBLE * 100 END
        AS revenue_growth_wow_percentage,
    CASE WHEN moving_avg_7d_revenue > 0 THEN (total_revenue::DOUBLE - moving_avg_7d_revenue) / moving_avg_7d_revenue * 100 END
        AS variance_from_7d_avg_percentage
FROM t
