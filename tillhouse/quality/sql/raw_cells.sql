-- An empty table gives one row of nulls with weight 0, so that its columns still appear.
SELECT table_name, weight, column_name, cell
FROM (
    SELECT table_name, ifnull(cells ->> 'weight', '0')::INTEGER AS weight,
           unnest(json_keys(cells)) AS column_name, unnest(cells ->> '$.*') AS cell
    FROM (
        SELECT 'raw_payments' AS table_name, to_json(t) AS cells
        FROM (VALUES (0)) LEFT JOIN (SELECT 1 AS weight, * FROM raw_payments) AS t ON true
        UNION ALL SELECT 'raw_users', to_json(t)
        FROM (VALUES (0)) LEFT JOIN (SELECT 1 AS weight, * FROM raw_users) AS t ON true
        UNION ALL SELECT 'raw_merchants', to_json(t)
        FROM (VALUES (0)) LEFT JOIN (SELECT 1 AS weight, * FROM raw_merchants) AS t ON true
        UNION ALL SELECT 'raw_currencies', to_json(t)
        FROM (VALUES (0)) LEFT JOIN (SELECT 1 AS weight, * FROM raw_currencies) AS t ON true
        UNION ALL SELECT 'raw_currency_rates', to_json(t)
        FROM (VALUES (0)) LEFT JOIN (SELECT 1 AS weight, * FROM raw_currency_rates) AS t ON true
    )
)
WHERE column_name <> 'weight'
