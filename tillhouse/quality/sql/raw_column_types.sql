WITH kinds AS (
    SELECT table_name, column_name, weight,
           CASE WHEN v = '' THEN NULL
                WHEN regexp_full_match(v, '[+-]?\d+') THEN 'integer'
                WHEN regexp_full_match(v, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN 'decimal'
                WHEN try_cast(v[:10] AS DATE) IS NULL THEN 'text'
                WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d') THEN 'date'
                WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                    THEN 'timestamp'
                ELSE 'text' END AS kind
    FROM (SELECT *, trim(ifnull(cell, ''), ' ') AS v FROM raw_cells)
)
SELECT table_name, column_name,
       sum(weight)::BIGINT - count(kind) AS missing_count,
       count(*) FILTER (kind = 'integer') AS integer_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'date') AS date_count,
       count(*) FILTER (kind = 'timestamp') AS timestamp_count,
       count(*) FILTER (kind = 'text') AS text_count,
       CASE WHEN count(kind) = 0 THEN 'text'
            WHEN integer_count >= 0.95 * count(kind) THEN 'integer'
            WHEN integer_count + decimal_count >= 0.95 * count(kind) THEN 'decimal'
            WHEN date_count >= 0.95 * count(kind) THEN 'date'
            WHEN date_count + timestamp_count >= 0.95 * count(kind) THEN 'timestamp'
            ELSE 'text' END AS inferred_type
FROM kinds
GROUP BY table_name, column_name
