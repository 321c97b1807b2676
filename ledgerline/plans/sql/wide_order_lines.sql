-- Bronze lines widened with customer and product names, profit estimate and calendar parts.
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
    WHERE h.SalesOrderID > 0 AND d.OrderQty > 0), cu AS (SELECT c.CustomerID, c.AccountNumber,
                concat_ws(' ', p.Title, p.FirstName, p.MiddleName, p.LastName, p.Suffix) AS full_name
         FROM sales_customer c LEFT JOIN person p ON c.PersonID = p.BusinessEntityID),
pr AS (SELECT p.ProductID, p.Name, c.Name AS category_name, p.ListPrice - p.StandardCost AS margin FROM product p
      LEFT JOIN product_subcategory s ON p.ProductSubcategoryID = s.ProductSubcategoryID
      LEFT JOIN product_category c ON s.ProductCategoryID = c.ProductCategoryID
      WHERE p.ProductID > 0 AND p.Name IS NOT NULL)
SELECT b.SalesOrderID AS sales_order_id, b.SalesOrderDetailID AS order_detail_id, b.CustomerID AS customer_id,
    b.ProductID AS product_id, cu.full_name AS customer_name, cu.AccountNumber AS account_number,
    pr.Name AS product_name, pr.category_name, b.LineTotal AS revenue,
    CAST(b.LineTotal * pr.margin AS DECIMAL(38, 6)) AS estimated_profit,
    year(b.OrderDate)::INTEGER AS order_year, quarter(b.OrderDate)::INTEGER AS order_quarter,
    month(b.OrderDate)::INTEGER AS order_month, strftime(b.OrderDate, '%A') AS order_weekday,
    CASE WHEN b.LineTotal >= 1000 THEN 'High Value' WHEN b.LineTotal >= 100 THEN 'Medium Value' ELSE 'Low Value' END
        AS order_value_category
FROM b LEFT JOIN cu ON cu.CustomerID = b.CustomerID LEFT JOIN pr ON pr.ProductID = b.ProductID
