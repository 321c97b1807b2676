-- Lines, orders, units, revenue, discount and revenue share per special offer.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), a AS (SELECT SpecialOfferID AS special_offer_id, COUNT(*) AS line_count, COUNT(DISTINCT SalesOrderID) AS order_count,
             SUM(OrderQty)::BIGINT AS total_units, SUM(LineTotal) AS total_revenue,
             SUM(UnitPrice * OrderQty - LineTotal) AS discount_given,
             AVG(UnitPriceDiscount::DOUBLE) AS avg_discount_fraction FROM s GROUP BY SpecialOfferID)
SELECT *, CASE WHEN SUM(total_revenue) OVER () > 0 THEN total_revenue::DOUBLE / (SUM(total_revenue) OVER ())::DOUBLE * 100 END
    AS revenue_share_percentage
FROM a
