-- Amounts, bands, tiers, rates and quality flags per silver line.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (SELECT * FROM b WHERE UnitPrice >= 0 AND LineTotal >= 0), x AS (SELECT *, CASE WHEN UnitPrice > 0 THEN UnitPriceDiscount::DOUBLE / UnitPrice::DOUBLE * 100 ELSE 0 END AS dp FROM s)
SELECT SalesOrderID AS sales_order_id, SalesOrderDetailID AS order_detail_id,
    UnitPrice * OrderQty AS gross_amount, UnitPrice * OrderQty - LineTotal AS discount_amount,
    LineTotal::DOUBLE / OrderQty AS effective_unit_price, dp AS discount_percentage,
    CASE WHEN LineTotal >= 1000 THEN 'High Value' WHEN LineTotal >= 500 THEN 'Medium Value'
         WHEN LineTotal >= 100 THEN 'Low Value' ELSE 'Minimal Value' END AS line_item_value_category,
    CASE WHEN dp = 0 THEN 'No Discount' WHEN dp < 5 THEN 'Minimal Discount' WHEN dp < 15 THEN 'Standard Discount'
         WHEN dp < 30 THEN 'High Discount' ELSE 'Clearance' END AS discount_strategy,
    CASE WHEN OrderQty >= 100 THEN 'Bulk Order' WHEN OrderQty >= 20 THEN 'Large Order'
         WHEN OrderQty >= 5 THEN 'Medium Order' ELSE 'Small Order' END AS order_size_category,
    CASE WHEN TotalDue >= 5000 THEN 'Enterprise' WHEN TotalDue >= 2000 THEN 'High Value'
         WHEN TotalDue >= 500 THEN 'Medium Value' ELSE 'Standard' END AS order_value_tier,
    CASE WHEN SubTotal > 0 THEN TaxAmt::DOUBLE / SubTotal::DOUBLE * 100 ELSE 0 END AS tax_rate_percentage,
    CASE WHEN SubTotal > 0 THEN Freight::DOUBLE / SubTotal::DOUBLE * 100 ELSE 0 END AS freight_percentage,
    CASE WHEN UnitPrice <= 0 OR OrderQty <= 0 OR LineTotal <= 0 OR TotalDue <= 0 THEN 1 ELSE 0 END
        AS has_data_quality_issue,
    CASE WHEN dp > 50 THEN 1 ELSE 0 END AS has_high_discount_flag
FROM x
