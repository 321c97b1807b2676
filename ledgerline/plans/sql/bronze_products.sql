-- Valid products with hierarchy names, flag labels, list margin, status and days on market.
SELECT p.ProductID AS product_id, p.ProductNumber AS product_number, p.Name AS product_name,
    p.ProductSubcategoryID AS product_subcategory_id, s.Name AS subcategory_name,
    s.ProductCategoryID AS product_category_id, c.Name AS category_name, p.Color AS color, p.Size AS size,
    p.Weight AS weight, p.MakeFlag::INTEGER AS make_flag,
    CASE WHEN p.MakeFlag IS NULL THEN 'Unknown' WHEN p.MakeFlag THEN 'Manufactured' ELSE 'Purchased' END
        AS make_description,
    p.FinishedGoodsFlag::INTEGER AS finished_goods_flag,
    CASE WHEN p.FinishedGoodsFlag IS NULL THEN 'Unknown' WHEN p.FinishedGoodsFlag THEN 'Salable' ELSE 'Not Salable' END
        AS finished_goods_description,
    p.SafetyStockLevel::INTEGER AS safety_stock_level, p.ReorderPoint::INTEGER AS reorder_point,
    p.StandardCost AS standard_cost, p.ListPrice AS list_price, p.ListPrice - p.StandardCost AS profit_margin,
    CASE WHEN p.ListPrice > 0 THEN (p.ListPrice - p.StandardCost)::DOUBLE / p.ListPrice::DOUBLE * 100 ELSE 0 END
        AS profit_margin_percentage,
    p.SellStartDate AS sell_start_date, p.SellEndDate AS sell_end_date, p.DiscontinuedDate AS discontinued_date,
    CASE WHEN p.DiscontinuedDate IS NOT NULL THEN 'Discontinued'
         WHEN p.SellEndDate < TIMESTAMP '2023-07-15 00:00:00' THEN 'Ended'
         WHEN p.SellStartDate > TIMESTAMP '2023-07-15 00:00:00' THEN 'Not Yet Available' ELSE 'Active' END
        AS product_status,
    CASE WHEN p.SellStartDate <= TIMESTAMP '2023-07-15 00:00:00'
         THEN datediff('day', CAST(p.SellStartDate AS DATE),
                       CAST(COALESCE(p.SellEndDate, TIMESTAMP '2023-07-15 00:00:00') AS DATE)) ELSE 0 END::INTEGER
        AS days_on_market,
    p.ProductModelID AS product_model_id, p.ModifiedDate AS product_modified_date,
    s.ModifiedDate AS subcategory_modified_date, c.ModifiedDate AS category_modified_date,
    TIMESTAMP '2023-07-15 00:00:00' AS loaded_at
FROM product p LEFT JOIN product_subcategory s ON p.ProductSubcategoryID = s.ProductSubcategoryID
LEFT JOIN product_category c ON s.ProductCategoryID = c.ProductCategoryID
WHERE p.ProductID > 0 AND p.Name IS NOT NULL
