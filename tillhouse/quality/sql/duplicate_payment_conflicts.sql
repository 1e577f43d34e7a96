WITH versioned AS (
    SELECT *, rank() OVER (PARTITION BY payment_id ORDER BY created_time) = 1 AS is_earliest
    FROM (SELECT *, count(*) AS n FROM typed_payments GROUP BY ALL)
)
SELECT payment_id,
       sum(n)::BIGINT AS copies,
       count(*) AS versions,
       concat_ws(',',
           if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
           if(count(DISTINCT [user_id]) > 1, 'user_id', NULL),
           if(count(DISTINCT [merchant_id]) > 1, 'merchant_id', NULL),
           if(count(DISTINCT [country_code]) > 1, 'country_code', NULL),
           if(count(DISTINCT [currency]) > 1, 'currency', NULL),
           if(count(DISTINCT [amount]) > 1, 'amount', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL),
           if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL),
           if(count(DISTINCT [created_at]) > 1, 'created_at', NULL),
           if(count(DISTINCT [paid_at]) > 1, 'paid_at', NULL)) AS differing_columns,
       min(created_time) AS earliest_created_at,
       count(*) FILTER (is_earliest) > 1 AS tied_at_earliest
FROM versioned
GROUP BY payment_id
HAVING sum(n) > 1
