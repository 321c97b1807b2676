-- Rank by value, running total and share of each silver line within its order.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0)
SELECT SalesOrderID AS sales_order_id, SalesOrderDetailID AS order_detail_id, LineTotal AS line_total,
    row_number() OVER (PARTITION BY SalesOrderID ORDER BY LineTotal DESC, SalesOrderDetailID) AS product_rank_in_order,
    SUM(LineTotal) OVER (PARTITION BY SalesOrderID ORDER BY SalesOrderDetailID
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_order_total,
    CASE WHEN SUM(LineTotal) OVER (PARTITION BY SalesOrderID) > 0 THEN
        LineTotal::DOUBLE / (SUM(LineTotal) OVER (PARTITION BY SalesOrderID))::DOUBLE * 100 ELSE 0 END
        AS percentage_of_order_total
FROM s
