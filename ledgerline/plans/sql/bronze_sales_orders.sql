-- Bronze order lines: current headers joined to distinct lines, labelled.
WITH h AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS rn
        FROM sales_order_header
        WHERE SalesOrderID IS NOT NULL AND ModifiedDate IS NOT NULL) t
    WHERE rn = 1), d AS (SELECT DISTINCT * FROM sales_order_detail)
SELECT h.SalesOrderID AS sales_order_id, d.SalesOrderDetailID AS order_detail_id,
       h.SalesOrderNumber AS sales_order_number, h.PurchaseOrderNumber AS purchase_order_number,
       h.OrderDate AS order_date, h.DueDate AS due_date, h.ShipDate AS ship_date,
       datediff('day', CAST(h.OrderDate AS DATE), CAST(h.ShipDate AS DATE))::INTEGER AS days_to_ship,
       h.Status::INTEGER AS status,
       CASE h.Status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
            WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' ELSE 'Unknown' END
           AS status_description,
       h.OnlineOrderFlag::INTEGER AS online_order_flag,
       CASE WHEN h.OnlineOrderFlag THEN 'Online' ELSE 'Offline' END AS order_channel,
       h.CustomerID AS customer_id, h.SalesPersonID AS sales_person_id, h.TerritoryID AS territory_id,
       h.BillToAddressID AS bill_to_address_id, h.ShipToAddressID AS ship_to_address_id,
       h.ShipMethodID AS ship_method_id, d.ProductID AS product_id,
       d.SpecialOfferID AS special_offer_id, d.OrderQty::INTEGER AS order_qty,
       d.UnitPrice AS unit_price, d.UnitPriceDiscount AS unit_price_discount,
       d.LineTotal AS line_total,
       CASE WHEN d.UnitPrice > 0 THEN d.UnitPriceDiscount::DOUBLE / d.UnitPrice::DOUBLE * 100 ELSE 0 END
           AS discount_percentage,
       CASE WHEN d.UnitPriceDiscount > 0 THEN 1 ELSE 0 END AS is_discounted,
       h.SubTotal AS order_subtotal, h.TaxAmt AS order_tax_amount, h.Freight AS order_freight,
       h.TotalDue AS order_total_due, h.ModifiedDate AS header_modified_date,
       d.ModifiedDate AS detail_modified_date, TIMESTAMP '2023-07-15 00:00:00' AS loaded_at
FROM h JOIN d ON h.SalesOrderID = d.SalesOrderID
WHERE h.SalesOrderID > 0 AND d.OrderQty > 0
