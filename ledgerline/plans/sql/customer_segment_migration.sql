-- Transitions between segments from 2022-07-01 to 2023-07-15, each from lines ordered before that date.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), a_r AS (
    SELECT CustomerID, COUNT(DISTINCT SalesOrderID) AS f, SUM(LineTotal) AS m, MIN(OrderDate) AS first_d,
           MAX(OrderDate) AS last_d FROM s WHERE OrderDate < TIMESTAMP '2022-07-01 00:00:00' GROUP BY CustomerID),
a AS (
    SELECT sc.CustomerID AS customer_id, r.CustomerID IS NOT NULL AS has_lines, COALESCE(r.f, 0) AS F,
        COALESCE(r.m, 0) AS M,
        CASE WHEN r.CustomerID IS NOT NULL THEN datediff('day', CAST(r.last_d AS DATE), DATE '2022-07-01') END AS R,
        datediff('day', CAST(r.first_d AS DATE), DATE '2022-07-01') AS first_age
    FROM sales_customer sc LEFT JOIN a_r r ON sc.CustomerID = r.CustomerID),
a_seg AS (
    SELECT customer_id, CASE
        WHEN R <= 90 AND F > 10 AND M >= 20000 THEN 'VIP'
        WHEN R <= 30 AND F >= 5 AND M >= 5000 THEN 'Champion'
        WHEN F >= 5 AND M >= 5000 THEN 'Loyal'
        WHEN R <= 90 AND F >= 2 AND M >= 1000 THEN 'Potential Loyalist'
        WHEN first_age <= 90 AND F = 1 THEN 'New Customer'
        WHEN R BETWEEN 91 AND 180 AND F >= 3 THEN 'At Risk'
        WHEN R > 180 AND F >= 3 THEN 'Lost'
        WHEN R > 180 AND F <= 2 THEN 'Hibernating'
        WHEN NOT has_lines THEN 'Prospect' ELSE 'Other' END AS seg FROM a),
tb_r AS (
    SELECT CustomerID, COUNT(DISTINCT SalesOrderID) AS f, SUM(LineTotal) AS m, MIN(OrderDate) AS first_d,
           MAX(OrderDate) AS last_d FROM s WHERE OrderDate < TIMESTAMP '2023-07-15 00:00:00' GROUP BY CustomerID),
tb AS (
    SELECT sc.CustomerID AS customer_id, r.CustomerID IS NOT NULL AS has_lines, COALESCE(r.f, 0) AS F,
        COALESCE(r.m, 0) AS M,
        CASE WHEN r.CustomerID IS NOT NULL THEN datediff('day', CAST(r.last_d AS DATE), DATE '2023-07-15') END AS R,
        datediff('day', CAST(r.first_d AS DATE), DATE '2023-07-15') AS first_age
    FROM sales_customer sc LEFT JOIN tb_r r ON sc.CustomerID = r.CustomerID),
tb_seg AS (
    SELECT customer_id, CASE
        WHEN R <= 90 AND F > 10 AND M >= 20000 THEN 'VIP'
        WHEN R <= 30 AND F >= 5 AND M >= 5000 THEN 'Champion'
        WHEN F >= 5 AND M >= 5000 THEN 'Loyal'
        WHEN R <= 90 AND F >= 2 AND M >= 1000 THEN 'Potential Loyalist'
        WHEN first_age <= 90 AND F = 1 THEN 'New Customer'
        WHEN R BETWEEN 91 AND 180 AND F >= 3 THEN 'At Risk'
        WHEN R > 180 AND F >= 3 THEN 'Lost'
        WHEN R > 180 AND F <= 2 THEN 'Hibernating'
        WHEN NOT has_lines THEN 'Prospect' ELSE 'Other' END AS seg FROM tb)
SELECT a_seg.seg AS from_segment, tb_seg.seg AS to_segment, COUNT(*) AS customers
FROM a_seg JOIN tb_seg USING (customer_id) GROUP BY 1, 2
