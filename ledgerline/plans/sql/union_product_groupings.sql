-- Subcategory and category tables stacked by column name with their origin.
SELECT 'product_subcategory' AS source_relation, ProductSubcategoryID, ProductCategoryID, Name, ModifiedDate
FROM product_subcategory
UNION ALL
SELECT 'product_category', NULL, ProductCategoryID, Name, ModifiedDate FROM product_category
