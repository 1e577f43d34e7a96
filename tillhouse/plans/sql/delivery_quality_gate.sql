SELECT *,
       dirty_rows_pct <= 5 AS accepted,
       if(accepted, row_count, 0) AS rows_loaded,
       if(accepted, 0, row_count) AS rows_held
FROM (
    SELECT delivered_on,
           count(*) AS row_count,
           round((100 * avg(list_sum([
               ifnull(country_code, '') = '',
               amount IS NULL,
               NOT regexp_full_match(ifnull(status, ''), '(?i) *(pending|success|failed|refunded) *'),
               try_cast(paid_at AS TIMESTAMP) < try_cast(created_at AS TIMESTAMP)
           ]::INTEGER[])))::DECIMAL(38, 12), 3)::DOUBLE AS dirty_rows_pct
    FROM raw_payment_batches
    GROUP BY ALL
)
