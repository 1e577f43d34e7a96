WITH cells AS (
    SELECT delivered_on,
           unnest(['country_code', 'currency', 'status', 'payment_method']) AS column_name,
           unnest([
               if(trim(country_code, ' ') <> '', upper(trim(country_code, ' ')), 'ZZ'),
               upper(trim(currency, ' ')),
               CASE WHEN word IN ('pending', 'success') THEN word
                    WHEN word IN ('refunded', 'refund', 'chargeback') THEN 'refunded'
                    ELSE 'failed' END,
               lower(trim(ifnull(payment_method, 'unknown'), ' '))
           ]) AS cell
    FROM (SELECT *, lower(trim(status, ' ')) AS word
          FROM (FROM raw_payments UNION ALL BY NAME FROM raw_payment_batches))
), mixes AS (
    SELECT delivered_on, column_name, cell, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY delivered_on, column_name) AS share
    FROM cells
    GROUP BY delivered_on, column_name, cell
)
SELECT d.delivered_on, d.column_name,
       sum(d.n)::BIGINT AS row_count,
       sum(if(e.n IS NULL, d.n, 0))::BIGINT AS unseen_rows,
       round(sum(greatest(d.share - ifnull(e.share, 0), 0))::DECIMAL(38, 12), 4)::DOUBLE AS drift,
       drift > 0.1 AS drifted
FROM mixes AS d
LEFT JOIN mixes AS e
    ON e.delivered_on IS NULL AND e.column_name = d.column_name
   AND e.cell IS NOT DISTINCT FROM d.cell
WHERE d.delivered_on IS NOT NULL
GROUP BY d.delivered_on, d.column_name
