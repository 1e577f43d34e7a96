WITH offers AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_at, ' *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)? *')
                THEN try_cast(trim(created_at) AS TIMESTAMP) END AS created_time,
           CASE WHEN regexp_full_match(paid_at, ' *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)? *')
                THEN try_cast(trim(paid_at) AS TIMESTAMP) END AS paid_time
    FROM (SELECT *, DATE '-infinity' AS delivered_on FROM raw_payments
          UNION ALL BY NAME FROM raw_payment_batches)
), snapshots AS (
    SELECT delivered_on, upper(trim(currency_code, ' ')) AS code,
           CASE WHEN regexp_full_match(rate_date, ' *\d{4}-\d\d-\d\d *')
                THEN try_cast(trim(rate_date) AS DATE) END AS day,
           try_cast(trim(to_usd_rate) AS DECIMAL(18, 6)) AS rate
    FROM (SELECT *, DATE '-infinity' AS delivered_on FROM raw_currency_rates
          UNION ALL BY NAME FROM raw_rate_batches)
), moments AS (
    SELECT delivered_on AS as_of FROM offers UNION SELECT delivered_on FROM snapshots
), winners AS (
    SELECT DISTINCT ON (payment_id, as_of) payment_id, as_of, upper(trim(currency, ' ')) AS code,
           if(paid_time < created_time, created_time, paid_time)::DATE AS paid_day
    FROM moments JOIN offers ON delivered_on <= as_of
    ORDER BY payment_id, as_of, created_time, order_id, user_id, merchant_id, country_code,
             currency, amount, status, payment_method, created_at, paid_at
), periods AS (
    SELECT as_of, code, day, max(rate) AS rate
    FROM moments JOIN snapshots ON delivered_on <= as_of
    WHERE day IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT payment_id, w.as_of, day, rate, concat(day, '/', rate) AS state,
           state <> lag(state) OVER (PARTITION BY payment_id ORDER BY w.as_of) AS differs
    FROM winners AS w
    ASOF LEFT JOIN periods AS p ON p.as_of = w.as_of AND p.code = w.code AND paid_day >= day
), latest AS (
    SELECT payment_id, last(day ORDER BY as_of) AS rate_date, last(rate ORDER BY as_of) AS to_usd_rate,
           max(as_of) FILTER (differs) AS repriced_on
    FROM states
    GROUP BY ALL
)
SELECT f.* EXCLUDE created_month REPLACE (
           try_cast(round(amount::DECIMAL(19, 2) * to_usd_rate, 2) AS DECIMAL(18, 2)) AS amount_usd),
       rate_date, to_usd_rate, created_month, repriced_on
FROM fct_incremental_merge AS f JOIN latest USING (payment_id)
