-- Quintile scores on recency, frequency and spend over every customer.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0),
r AS (SELECT CustomerID, MAX(OrderDate) AS last_date, COUNT(DISTINCT SalesOrderID) AS f,
             SUM(LineTotal) AS m FROM b GROUP BY CustomerID),
x AS (SELECT sc.CustomerID AS customer_id,
             datediff('day', CAST(r.last_date AS DATE), CAST(TIMESTAMP '2023-07-15 00:00:00' AS DATE))::INTEGER AS recency_days,
             COALESCE(r.f, 0) AS frequency_orders, r.m AS monetary_total
      FROM sales_customer sc LEFT JOIN r ON sc.CustomerID = r.CustomerID),
y AS (SELECT *,
    ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS recency_score,
    ntile(5) OVER (ORDER BY frequency_orders, customer_id) AS frequency_score,
    ntile(5) OVER (ORDER BY monetary_total ASC NULLS FIRST, customer_id) AS monetary_score
    FROM x)
SELECT *, CASE WHEN recency_score >= 4 AND frequency_score >= 4 THEN 'Champions'
               WHEN recency_score >= 3 AND frequency_score >= 3 THEN 'Loyal Customers'
               WHEN recency_score <= 2 THEN 'At Risk' ELSE 'Regular' END AS customer_segment
FROM y
