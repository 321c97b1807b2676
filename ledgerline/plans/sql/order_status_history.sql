-- Each distinct header version with the interval during which it was current.
WITH v AS (SELECT DISTINCT ON (SalesOrderID, ModifiedDate) SalesOrderID, RevisionNumber, Status, ShipDate, ModifiedDate
           FROM sales_order_header WHERE SalesOrderID IS NOT NULL)
SELECT SalesOrderID AS sales_order_id, RevisionNumber AS revision_number, Status AS status, ShipDate AS ship_date,
    ModifiedDate AS valid_from, LEAD(ModifiedDate) OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate) AS valid_to,
    LEAD(ModifiedDate) OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate) IS NULL AS is_current
FROM v
