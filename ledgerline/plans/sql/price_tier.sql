-- Priced products classed Premium, Standard or Budget by list price.
SELECT p.ProductID AS product_id, p.Name AS product_name, c.Name AS category_name, s.Name AS subcategory_name,
    p.ListPrice AS list_price, p.StandardCost AS standard_cost, p.ListPrice - p.StandardCost AS profit_margin,
    CASE WHEN p.ListPrice > 1000 THEN 'Premium' WHEN p.ListPrice > 100 THEN 'Standard' ELSE 'Budget' END AS price_tier
FROM product p LEFT JOIN product_subcategory s ON p.ProductSubcategoryID = s.ProductSubcategoryID
LEFT JOIN product_category c ON s.ProductCategoryID = c.ProductCategoryID
WHERE p.ListPrice > 0
