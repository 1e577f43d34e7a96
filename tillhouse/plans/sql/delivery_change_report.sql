WITH offers AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_at, ' *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)? *')
                THEN try_cast(trim(created_at) AS TIMESTAMP) END AS created_time,
           if(lower(trim(status, ' ')) = 'success', try_cast(
               round(try_cast(amount AS DECIMAL(18, 2))::DECIMAL(19, 2) * fixed_rate, 2)
               AS DECIMAL(18, 2)
           ), 0) AS earned
    FROM (SELECT *, DATE '-infinity' AS delivered_on FROM raw_payments
          UNION ALL BY NAME FROM raw_payment_batches) AS p
    LEFT JOIN (SELECT currency AS code, fixed_rate FROM fixed_rates)
        ON code = upper(trim(p.currency, ' '))
), winners AS (
    SELECT DISTINCT ON (payment_id, as_of) as_of, offers.*
    FROM (SELECT DISTINCT payment_id, delivered_on AS as_of FROM offers)
    JOIN offers USING (payment_id)
    WHERE delivered_on <= as_of
    ORDER BY payment_id, as_of, created_time, order_id, user_id, merchant_id, country_code,
             currency, amount, status, payment_method, created_at, paid_at, delivered_on
), effects AS (
    SELECT delivered_on, created_time, earned,
           lag(as_of) OVER history IS NULL AS is_new,
           lag(created_time) OVER history AS created_before,
           lag(earned) OVER history AS earned_before
    FROM winners
    WINDOW history AS (PARTITION BY payment_id ORDER BY as_of)
    QUALIFY as_of = delivered_on
)
SELECT delivered_on, row_count,
       count(*) FILTER (is_new) AS new_payments,
       count(*) FILTER (NOT is_new) AS replaced_payments,
       min(least(created_time, created_before))::DATE AS earliest_day,
       ifnull(sum(earned), 0) - ifnull(sum(earned_before), 0) AS gmv_change_usd
FROM (SELECT delivered_on, count(*) AS row_count FROM raw_payment_batches GROUP BY ALL)
LEFT JOIN effects USING (delivered_on)
GROUP BY ALL
