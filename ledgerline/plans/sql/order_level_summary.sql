-- One row per order with kept lines: counts, units and amounts.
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
SELECT SalesOrderID AS sales_order_id, CustomerID AS customer_id, OrderDate AS order_date, Status::INTEGER AS status,
    OnlineOrderFlag::INTEGER AS online_order_flag, COUNT(*) AS line_count, COUNT(DISTINCT ProductID) AS distinct_products,
    SUM(OrderQty)::BIGINT AS total_units, SUM(LineTotal) AS net_amount, SUM(UnitPrice * OrderQty) AS gross_amount,
    SUM(UnitPrice * OrderQty) - SUM(LineTotal) AS discount_amount, TotalDue AS total_due
FROM s GROUP BY SalesOrderID, CustomerID, OrderDate, Status, OnlineOrderFlag, TotalDue
