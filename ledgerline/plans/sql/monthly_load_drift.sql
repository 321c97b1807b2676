-- Rows, share of NULLs and shift against the month before, per source table, month of load and column.
WITH v AS (
    SELECT 'sales_order_header' AS source_table, date_trunc('month', ModifiedDate)::DATE AS load_month,
           unnest([{'c': 'TotalDue', 'm': TotalDue::DECIMAL(38,6), 't': NULL::VARCHAR, 'k': 'measure'},
                   {'c': 'Status', 'm': NULL, 't': Status::VARCHAR, 'k': 'code'},
                   {'c': 'OnlineOrderFlag', 'm': NULL, 't': OnlineOrderFlag::VARCHAR, 'k': 'code'},
                   {'c': 'TerritoryID', 'm': NULL, 't': TerritoryID::VARCHAR, 'k': 'code'},
                   {'c': 'ShipMethodID', 'm': NULL, 't': ShipMethodID::VARCHAR, 'k': 'code'}]) AS e
    FROM sales_order_header
    UNION ALL
    SELECT 'sales_order_detail', date_trunc('month', ModifiedDate)::DATE,
           unnest([{'c': 'OrderQty', 'm': OrderQty::DECIMAL(38,6), 't': NULL::VARCHAR, 'k': 'measure'},
                   {'c': 'UnitPrice', 'm': UnitPrice::DECIMAL(38,6), 't': NULL, 'k': 'measure'},
                   {'c': 'LineTotal', 'm': LineTotal::DECIMAL(38,6), 't': NULL, 'k': 'measure'},
                   {'c': 'ProductID', 'm': NULL, 't': ProductID::VARCHAR, 'k': 'code'},
                   {'c': 'SpecialOfferID', 'm': NULL, 't': SpecialOfferID::VARCHAR, 'k': 'code'}])
    FROM sales_order_detail
    UNION ALL
    SELECT 'sales_customer', date_trunc('month', ModifiedDate)::DATE,
           {'c': 'TerritoryID', 'm': NULL::DECIMAL(38,6), 't': TerritoryID::VARCHAR, 'k': 'code'}
    FROM sales_customer
    UNION ALL
    SELECT 'person', date_trunc('month', ModifiedDate)::DATE,
           unnest([{'c': 'PersonType', 'm': NULL::DECIMAL(38,6), 't': PersonType::VARCHAR, 'k': 'code'},
                   {'c': 'EmailPromotion', 'm': NULL, 't': EmailPromotion::VARCHAR, 'k': 'code'}])
    FROM person),
r AS (SELECT source_table, load_month, e.c AS column_name, e.k AS kind, e.m AS m, e.t AS t FROM v),
months AS (
    SELECT source_table, column_name, kind, load_month, count(*) AS row_count,
           count(*) FILTER (WHERE m IS NULL AND t IS NULL) AS nulls
    FROM r GROUP BY ALL),
pairs AS (
    SELECT a.source_table, a.column_name, a.kind, a.load_month, (a.row_count - a.nulls)::DOUBLE AS n, (b.row_count - b.nulls)::DOUBLE AS p
    FROM months a JOIN months b USING (source_table, column_name)
    WHERE b.load_month = a.load_month - INTERVAL 1 MONTH AND a.row_count > a.nulls AND b.row_count > b.nulls),
counts AS (
    SELECT p.source_table, p.column_name, p.load_month, p.kind, r.m, r.t,
           count(*) FILTER (WHERE r.load_month = p.load_month) / any_value(p.n)
             - count(*) FILTER (WHERE r.load_month < p.load_month) / any_value(p.p) AS d
    FROM pairs p JOIN r USING (source_table, column_name)
    WHERE (r.load_month = p.load_month OR r.load_month = p.load_month - INTERVAL 1 MONTH) AND (r.m IS NOT NULL OR r.t IS NOT NULL)
    GROUP BY ALL),
shifts AS (
    SELECT source_table, column_name, load_month, max(abs(upto)) AS shift FROM (
        SELECT *, sum(d) OVER (PARTITION BY source_table, column_name, load_month ORDER BY m) AS upto FROM counts WHERE kind = 'measure')
    GROUP BY ALL
    UNION ALL
    SELECT source_table, column_name, load_month, sum(abs(d)) / 2 FROM counts WHERE kind = 'code' GROUP BY ALL)
SELECT source_table, load_month, column_name, row_count, nulls::DOUBLE / row_count AS null_share, shift
FROM months LEFT JOIN shifts USING (source_table, column_name, load_month)
