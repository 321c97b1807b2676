-- Every customer with its person's names, display name, type labels.
SELECT c.CustomerID AS customer_id, c.AccountNumber AS account_number, c.PersonID AS person_id,
    p.PersonType AS person_type,
    CASE p.PersonType WHEN 'SC' THEN 'Store Contact' WHEN 'IN' THEN 'Individual Customer'
        WHEN 'SP' THEN 'Sales Person' WHEN 'EM' THEN 'Employee' WHEN 'VC' THEN 'Vendor Contact'
        WHEN 'GC' THEN 'General Contact' ELSE 'Unknown' END AS person_type_description,
    p.Title AS title, p.FirstName AS first_name, p.MiddleName AS middle_name, p.LastName AS last_name,
    p.Suffix AS suffix, concat_ws(' ', p.Title, p.FirstName, p.MiddleName, p.LastName, p.Suffix) AS full_name,
    c.StoreID AS store_id, c.TerritoryID AS territory_id,
    CASE WHEN c.StoreID IS NOT NULL THEN 'Business' WHEN c.PersonID IS NOT NULL THEN 'Individual'
         ELSE 'Unknown' END AS customer_type,
    c.ModifiedDate AS customer_modified_date, p.ModifiedDate AS person_modified_date,
    TIMESTAMP '2023-07-15 00:00:00' AS loaded_at
FROM sales_customer c LEFT JOIN person p ON c.PersonID = p.BusinessEntityID
