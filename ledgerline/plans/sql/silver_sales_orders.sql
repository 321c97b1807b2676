-- Silver order lines: bronze lines passing the amount rules, enriched, with per-order windows.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), s AS (
    SELECT b.*, h.SalesOrderNumber, h.PurchaseOrderNumber,
        CASE WHEN b.UnitPrice > 0 THEN b.UnitPriceDiscount::DOUBLE / b.UnitPrice::DOUBLE * 100 ELSE 0 END AS dp,
        datediff('day', CAST(b.OrderDate AS DATE), CAST(b.ShipDate AS DATE))::INTEGER AS dts
    FROM b JOIN h ON h.SalesOrderID = b.SalesOrderID
    WHERE b.UnitPrice >= 0 AND b.LineTotal >= 0)
SELECT SalesOrderID AS sales_order_id, SalesOrderDetailID AS order_detail_id, SalesOrderNumber AS sales_order_number,
    OrderDate AS order_date, DueDate AS due_date, ShipDate AS ship_date, dts AS days_to_ship,
    year(OrderDate)::INTEGER AS order_year, quarter(OrderDate)::INTEGER AS order_quarter,
    month(OrderDate)::INTEGER AS order_month, day(OrderDate)::INTEGER AS order_day,
    (dayofweek(OrderDate) + 1)::INTEGER AS order_day_of_week, dayname(OrderDate) AS order_day_name,
    monthname(OrderDate) AS order_month_name,
    year(OrderDate + INTERVAL 6 MONTH)::INTEGER AS fiscal_year, quarter(OrderDate + INTERVAL 6 MONTH)::INTEGER AS fiscal_quarter,
    CASE WHEN OrderDate IS NULL THEN NULL WHEN dayofweek(OrderDate) IN (0, 6) THEN 0 ELSE 1 END AS is_weekday,
    CASE WHEN OrderDate IS NULL THEN NULL WHEN dayofweek(OrderDate) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    Status::INTEGER AS status,
    CASE Status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
        WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' ELSE 'Unknown' END AS status_description,
    OnlineOrderFlag::INTEGER AS online_order_flag,
    CASE WHEN OnlineOrderFlag THEN 'Online' ELSE 'Offline' END AS order_channel,
    CASE WHEN OnlineOrderFlag AND SalesPersonID IS NULL THEN 'Direct Online'
         WHEN OnlineOrderFlag THEN 'Assisted Online'
         WHEN NOT OnlineOrderFlag AND SalesPersonID IS NOT NULL THEN 'Sales Person'
         WHEN NOT OnlineOrderFlag THEN 'Walk-in' ELSE 'Unknown' END AS order_channel_detail,
    CustomerID AS customer_id, SalesPersonID AS sales_person_id, TerritoryID AS territory_id, ProductID AS product_id,
    OrderQty::INTEGER AS order_qty, UnitPrice AS unit_price, UnitPriceDiscount AS unit_price_discount,
    LineTotal AS line_total, dp AS discount_percentage, CASE WHEN UnitPriceDiscount > 0 THEN 1 ELSE 0 END AS is_discounted,
    UnitPrice * OrderQty AS gross_amount, UnitPrice * OrderQty - LineTotal AS discount_amount,
    LineTotal::DOUBLE / OrderQty AS effective_unit_price,
    CASE WHEN LineTotal >= 1000 THEN 'High Value' WHEN LineTotal >= 500 THEN 'Medium Value'
         WHEN LineTotal >= 100 THEN 'Low Value' ELSE 'Minimal Value' END AS line_item_value_category,
    CASE WHEN dp = 0 THEN 'No Discount' WHEN dp < 5 THEN 'Minimal Discount' WHEN dp < 15 THEN 'Standard Discount'
         WHEN dp < 30 THEN 'High Discount' ELSE 'Clearance' END AS discount_strategy,
    SubTotal AS order_subtotal, TaxAmt AS order_tax_amount, Freight AS order_freight, TotalDue AS order_total_due,
    CASE WHEN SubTotal > 0 THEN TaxAmt::DOUBLE / SubTotal::DOUBLE * 100 ELSE 0 END AS tax_rate_percentage,
    CASE WHEN SubTotal > 0 THEN Freight::DOUBLE / SubTotal::DOUBLE * 100 ELSE 0 END AS freight_percentage,
    CASE WHEN TotalDue >= 5000 THEN 'Enterprise' WHEN TotalDue >= 2000 THEN 'High Value'
         WHEN TotalDue >= 500 THEN 'Medium Value' ELSE 'Standard' END AS order_value_tier,
    CASE WHEN ShipDate IS NULL THEN 'Not Shipped' WHEN ShipDate <= DueDate THEN 'On Time'
         WHEN ShipDate > DueDate THEN 'Late' ELSE 'Unknown' END AS shipping_performance,
    CASE WHEN ShipDate > DueDate THEN datediff('day', CAST(DueDate AS DATE), CAST(ShipDate AS DATE)) ELSE 0 END::INTEGER
        AS days_late,
    CASE WHEN dts IS NULL THEN 'Not Shipped' WHEN dts = 0 THEN 'Same Day' WHEN dts <= 1 THEN 'Next Day'
         WHEN dts <= 3 THEN 'Express' WHEN dts <= 7 THEN 'Standard' ELSE 'Slow' END AS shipping_speed_category,
    CASE WHEN OrderQty >= 100 THEN 'Bulk Order' WHEN OrderQty >= 20 THEN 'Large Order'
         WHEN OrderQty >= 5 THEN 'Medium Order' ELSE 'Small Order' END AS order_size_category,
    CASE WHEN UnitPrice <= 0 OR OrderQty <= 0 OR LineTotal <= 0 OR TotalDue <= 0 THEN 1 ELSE 0 END
        AS has_data_quality_issue,
    CASE WHEN dp > 50 THEN 1 ELSE 0 END AS has_high_discount_flag,
    CASE WHEN Status IN (4, 6) THEN 1 ELSE 0 END AS is_cancelled,
    CASE WHEN Status = 5 AND ShipDate IS NOT NULL THEN 1 ELSE 0 END AS is_completed,
    TIMESTAMP '2023-07-15 00:00:00' AS bronze_loaded_at, TIMESTAMP '2023-07-15 00:00:00' AS silver_loaded_at,
    row_number() OVER (PARTITION BY SalesOrderID ORDER BY LineTotal DESC, SalesOrderDetailID)::INTEGER
        AS product_rank_in_order,
    SUM(LineTotal) OVER (PARTITION BY SalesOrderID ORDER BY SalesOrderDetailID
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_order_total,
    CASE WHEN SUM(LineTotal) OVER (PARTITION BY SalesOrderID) > 0 THEN
        LineTotal::DOUBLE / (SUM(LineTotal) OVER (PARTITION BY SalesOrderID))::DOUBLE * 100 ELSE 0 END
        AS percentage_of_order_total
FROM s
