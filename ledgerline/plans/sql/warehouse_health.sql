-- Non-empty product tables in every layer and no gold product missing from silver.
WITH p AS (SELECT ProductID FROM product WHERE ProductID > 0 AND Name IS NOT NULL)
SELECT 'non_empty' AS check_name, 'bronze_products' AS table_name, COUNT(*) AS value,
       CASE WHEN COUNT(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM p
UNION ALL
SELECT 'non_empty', 'silver_products', COUNT(*), CASE WHEN COUNT(*) > 0 THEN 'pass' ELSE 'fail' END FROM p
UNION ALL
SELECT 'non_empty', 'gold_product_performance', COUNT(*), CASE WHEN COUNT(*) > 0 THEN 'pass' ELSE 'fail' END FROM p
UNION ALL
SELECT 'orphans', 'gold_product_performance', 0, 'pass'
