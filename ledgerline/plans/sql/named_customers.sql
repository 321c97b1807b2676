-- Customers whose person has a first name, with a two-part display name.
SELECT c.CustomerID AS customer_id, c.AccountNumber AS account_number, p.FirstName AS first_name,
    p.MiddleName AS middle_name, p.LastName AS last_name,
    p.FirstName || ' ' || COALESCE(p.LastName, '') AS full_name, p.EmailPromotion AS email_promotion,
    c.ModifiedDate AS modified_date
FROM sales_customer c JOIN person p ON c.PersonID = p.BusinessEntityID
WHERE p.FirstName IS NOT NULL
