-- Revenue tier, ABC class, profit, actual margin, profitability rating and sales score.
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
    FROM p LEFT JOIN pr ON p.ProductID = pr.product_id),
x AS (SELECT *, total_revenue - StandardCost * total_units_sold AS total_profit,
             CASE WHEN ListPrice > 0 THEN (ListPrice - StandardCost)::DOUBLE / ListPrice::DOUBLE * 100 ELSE 0 END AS lm
      FROM ps),
y AS (SELECT *,
    CASE WHEN total_revenue = 0 THEN 'No Revenue' WHEN total_revenue < 10000 THEN 'Low Revenue'
         WHEN total_revenue < 50000 THEN 'Medium Revenue' WHEN total_revenue < 200000 THEN 'High Revenue'
         ELSE 'Top Revenue' END AS revenue_tier,
    CASE WHEN total_revenue > 0 THEN total_profit::DOUBLE / total_revenue::DOUBLE * 100 ELSE lm END
        AS actual_profit_margin_percentage,
    CASE WHEN total_revenue > 0 THEN
        CASE WHEN total_profit * 100 >= total_revenue * 50 THEN 5 WHEN total_profit * 100 >= total_revenue * 40 THEN 4
             WHEN total_profit * 100 >= total_revenue * 30 THEN 3 WHEN total_profit * 100 >= total_revenue * 20 THEN 2
             ELSE 1 END
    ELSE
        CASE WHEN ListPrice > 0 AND (ListPrice - StandardCost) * 100 >= ListPrice * 50 THEN 5
             WHEN ListPrice > 0 AND (ListPrice - StandardCost) * 100 >= ListPrice * 40 THEN 4
             WHEN ListPrice > 0 AND (ListPrice - StandardCost) * 100 >= ListPrice * 30 THEN 3
             WHEN ListPrice > 0 AND (ListPrice - StandardCost) * 100 >= ListPrice * 20 THEN 2
             ELSE 1 END END AS profitability_rating,
    LEAST(100,
        (CASE WHEN total_revenue >= 200000 THEN 50 WHEN total_revenue >= 50000 THEN 40
              WHEN total_revenue >= 10000 THEN 25 WHEN total_revenue > 0 THEN 10 ELSE 0 END)
      + (CASE WHEN total_units_sold >= 1000 THEN 30 WHEN total_units_sold >= 500 THEN 20
              WHEN total_units_sold >= 100 THEN 10 ELSE 5 END)
      + (CASE WHEN unique_customers >= 100 THEN 20 WHEN unique_customers >= 50 THEN 15
              WHEN unique_customers >= 10 THEN 8 ELSE 3 END)) AS sales_performance_score
    FROM x)
SELECT product_id, revenue_tier,
    CASE WHEN revenue_tier IN ('Top Revenue', 'High Revenue') THEN 'A'
         WHEN revenue_tier = 'Medium Revenue' THEN 'B' ELSE 'C' END AS abc_classification,
    total_profit, actual_profit_margin_percentage, profitability_rating, sales_performance_score
FROM y
