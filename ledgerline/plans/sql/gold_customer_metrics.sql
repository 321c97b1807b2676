-- The customer mart: segments, scores, risks and next actions for every customer.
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
    SELECT CustomerID, COUNT(DISTINCT SalesOrderID) AS f, COUNT(DISTINCT SalesOrderDetailID) AS li,
        COUNT(DISTINCT ProductID) AS up, SUM(LineTotal) AS m, AVG(LineTotal::DOUBLE) AS ali,
        SUM(TotalDue)::DOUBLE / COUNT(DISTINCT SalesOrderID) AS aov, MAX(TotalDue) AS lov,
        SUM(OrderQty)::BIGINT AS units,
        AVG(CASE WHEN UnitPrice > 0 THEN UnitPriceDiscount::DOUBLE / UnitPrice::DOUBLE * 100 ELSE 0 END) AS adp,
        SUM(UnitPrice * OrderQty - LineTotal) AS disc, MIN(OrderDate) AS fo, MAX(OrderDate) AS lo,
        COUNT(*) FILTER (WHERE OnlineOrderFlag) AS onl, COUNT(*) FILTER (WHERE NOT OnlineOrderFlag) AS offl,
        COUNT(*) FILTER (WHERE Status = 5 AND ShipDate IS NOT NULL) AS comp,
        COUNT(*) FILTER (WHERE Status IN (4, 6)) AS canc,
        COUNT(*) FILTER (WHERE UnitPriceDiscount > 0) AS dl
    FROM s GROUP BY CustomerID),
bc AS (
    SELECT c.CustomerID AS customer_id, c.AccountNumber AS account_number,
        concat_ws(' ', p.Title, p.FirstName, p.MiddleName, p.LastName, p.Suffix) AS full_name,
        CASE WHEN c.StoreID IS NOT NULL THEN 'Business' WHEN c.PersonID IS NOT NULL THEN 'Individual'
             ELSE 'Unknown' END AS customer_type,
        CASE p.PersonType WHEN 'SC' THEN 'Store Contact' WHEN 'IN' THEN 'Individual Customer'
            WHEN 'SP' THEN 'Sales Person' WHEN 'EM' THEN 'Employee' WHEN 'VC' THEN 'Vendor Contact'
            WHEN 'GC' THEN 'General Contact' ELSE 'Unknown' END AS person_type_description
    FROM sales_customer c LEFT JOIN person p ON c.PersonID = p.BusinessEntityID),
j AS (
    SELECT bc.*, r.CustomerID IS NOT NULL AS has, COALESCE(r.f, 0) AS F, COALESCE(r.li, 0) AS li,
        COALESCE(r.up, 0) AS up, COALESCE(r.m, 0) AS M, COALESCE(r.ali, 0) AS ali, COALESCE(r.aov, 0) AS aov,
        COALESCE(r.lov, 0) AS lov, COALESCE(r.units, 0) AS units, COALESCE(r.adp, 0) AS adp,
        COALESCE(r.disc, 0) AS disc, r.fo, r.lo, COALESCE(r.onl, 0) AS onl, COALESCE(r.offl, 0) AS offl,
        COALESCE(r.comp, 0) AS comp, COALESCE(r.canc, 0) AS canc, COALESCE(r.dl, 0) AS dl,
        COALESCE(datediff('day', CAST(r.fo AS DATE), CAST(r.lo AS DATE)), 0)::INTEGER AS tenure,
        CASE WHEN r.CustomerID IS NOT NULL THEN datediff('day', CAST(r.lo AS DATE), CAST(TIMESTAMP '2023-07-15 00:00:00' AS DATE)) END::INTEGER AS R,
        datediff('day', CAST(r.fo AS DATE), CAST(TIMESTAMP '2023-07-15 00:00:00' AS DATE)) AS first_age,
        COALESCE((year(TIMESTAMP '2023-07-15 00:00:00') - year(r.fo)) * 12 + month(TIMESTAMP '2023-07-15 00:00:00') - month(r.fo), 0)::INTEGER AS age_months
    FROM bc LEFT JOIN r ON r.CustomerID = bc.customer_id),
k AS (
    SELECT *,
        CASE WHEN tenure > 30 THEN F / (tenure / 30.0) ELSE 0 END::DOUBLE AS opm,
        CASE WHEN F > 0 THEN comp::DOUBLE / F * 100 ELSE 0 END AS ocr,
        CASE
            WHEN R <= 90 AND F > 10 AND M >= 20000 THEN 'VIP'
            WHEN R <= 30 AND F >= 5 AND M >= 5000 THEN 'Champion'
            WHEN F >= 5 AND M >= 5000 THEN 'Loyal'
            WHEN R <= 90 AND F >= 2 AND M >= 1000 THEN 'Potential Loyalist'
            WHEN first_age <= 90 AND F = 1 THEN 'New Customer'
            WHEN R BETWEEN 91 AND 180 AND F >= 3 THEN 'At Risk'
            WHEN R > 180 AND F >= 3 THEN 'Lost'
            WHEN R > 180 AND F <= 2 THEN 'Hibernating'
            WHEN NOT has THEN 'Prospect' ELSE 'Other' END AS seg
    FROM j)
SELECT customer_id, account_number, full_name, customer_type, person_type_description, seg AS customer_segment,
    CASE WHEN NOT has THEN 'Never Purchased' WHEN R <= 30 THEN 'Active' WHEN R <= 90 THEN 'Recent'
         WHEN R <= 180 THEN 'Lapsed' ELSE 'Dormant' END AS recency_segment,
    CASE WHEN F = 0 THEN 'No Orders' WHEN F = 1 THEN 'One-time' WHEN F <= 5 THEN 'Occasional'
         WHEN F <= 10 THEN 'Regular' ELSE 'Frequent' END AS frequency_segment,
    CASE WHEN M = 0 THEN 'No Value' WHEN M < 1000 THEN 'Low Value' WHEN M < 5000 THEN 'Medium Value'
         WHEN M < 20000 THEN 'High Value' ELSE 'VIP' END AS monetary_segment,
    CASE WHEN onl > offl THEN 'Online Preferred' WHEN offl > onl THEN 'Offline Preferred'
         WHEN onl = offl AND onl > 0 THEN 'Omnichannel' ELSE 'No Orders' END AS channel_preference,
    F AS total_orders, li AS total_line_items, up AS unique_products_purchased, units AS total_units_purchased,
    opm AS orders_per_month,
    CASE WHEN F > 0 THEN up::DOUBLE / li * 100 ELSE 0 END AS product_diversity_score,
    M AS lifetime_value, aov AS avg_order_value, ali AS avg_line_item_value, lov AS largest_order_value,
    CASE WHEN M >= 50000 THEN 5 WHEN M >= 20000 THEN 4 WHEN M >= 5000 THEN 3 WHEN M >= 1000 THEN 2 ELSE 1 END
        AS customer_value_rating,
    fo AS first_order_date, lo AS last_order_date, age_months AS customer_age_months,
    tenure AS customer_tenure_days, R AS days_since_last_order,
    CASE WHEN age_months > 0 THEN M::DOUBLE / age_months ELSE 0 END AS ltv_per_month,
    ocr AS order_completion_rate, canc AS cancelled_orders_count, onl AS online_orders_count,
    offl AS offline_orders_count,
    CASE WHEN NOT has THEN 0.0 ELSE LEAST(100.0,
        (CASE WHEN R <= 30 THEN 40 WHEN R <= 90 THEN 30 WHEN R <= 180 THEN 15 ELSE 5 END)
        + (CASE WHEN opm >= 2 THEN 30 WHEN opm >= 1 THEN 20 WHEN opm >= 0.5 THEN 10 ELSE 5 END)
        + 0.3 * ocr) END AS engagement_score,
    adp AS avg_discount_percentage, disc AS total_discount_received,
    CASE WHEN dl = 0 THEN 'Never Discounted' WHEN dl::DOUBLE / F < 0.25 THEN 'Rarely Discounted'
         WHEN dl::DOUBLE / F < 0.75 THEN 'Sometimes Discounted' ELSE 'Frequently Discounted' END
        AS discount_usage_pattern,
    CASE WHEN F > 0 THEN (CASE WHEN M != 0 THEN disc::DOUBLE / M::DOUBLE * 100 END) ELSE 0 END
        AS discount_dependency_percentage,
    CASE WHEN seg = 'Lost' THEN 90 WHEN seg = 'At Risk' THEN 70 WHEN seg = 'Hibernating' THEN 60
         WHEN R > 180 THEN 50 WHEN R > 90 THEN 30 WHEN ocr < 50 THEN 40 ELSE 10 END AS churn_risk_score,
    CASE WHEN seg IN ('At Risk', 'Lost', 'Hibernating') AND M >= 5000 AND F >= 5 THEN 'High Potential'
         WHEN seg IN ('At Risk', 'Lost') AND F >= 3 THEN 'Medium Potential'
         WHEN seg IN ('Hibernating', 'Lost') THEN 'Low Potential' ELSE 'Not Applicable' END AS reactivation_potential,
    CASE WHEN seg IN ('Champion', 'Loyal') AND aov < 1000 THEN 'High Upsell Opportunity'
         WHEN seg = 'Potential Loyalist' AND aov < 500 THEN 'Medium Upsell Opportunity'
         WHEN F >= 3 AND aov < lov::DOUBLE / 2 THEN 'Upsell Potential' ELSE 'Standard' END AS upsell_opportunity,
    CASE WHEN up < 3 AND F >= 3 THEN 'High Cross-sell Opportunity'
         WHEN up < 5 AND F >= 5 THEN 'Medium Cross-sell Opportunity' ELSE 'Standard' END AS crosssell_opportunity,
    CASE seg WHEN 'VIP' THEN 'VIP Retention Program' WHEN 'Champion' THEN 'Loyalty Rewards'
        WHEN 'Loyal' THEN 'Upsell Campaign' WHEN 'Potential Loyalist' THEN 'Nurture Campaign'
        WHEN 'New Customer' THEN 'Onboarding Program' WHEN 'At Risk' THEN 'Win-back Campaign'
        WHEN 'Lost' THEN 'Reactivation Campaign' WHEN 'Hibernating' THEN 'Re-engagement Email'
        WHEN 'Prospect' THEN 'Acquisition Campaign' ELSE 'Review' END AS recommended_action,
    CASE WHEN seg IN ('VIP', 'Champion') THEN 1 WHEN seg IN ('Loyal', 'At Risk') THEN 2
         WHEN seg IN ('Potential Loyalist', 'Lost') THEN 3 ELSE 4 END AS marketing_priority,
    TIMESTAMP '2023-07-15 00:00:00' AS created_at
FROM k
