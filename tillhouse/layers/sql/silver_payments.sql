SELECT payment_id, order_id, user_id, merchant_id,
       if(trim(w.country_code, ' ') <> '', upper(trim(w.country_code, ' ')), 'ZZ') AS country_code,
       upper(trim(w.currency, ' ')) AS currency,
       ifnull(amount_value, 0)::DECIMAL(18, 2) AS amount,
       lower(trim(ifnull(w.payment_method, 'unknown'), ' ')) AS payment_method,
       outcome AS status,
       w.status AS status_raw,
       ifnull(w.status <> outcome, true) AS status_normalized,
       created_time AS created_at,
       if(paid_time < created_time, created_time, paid_time) AS paid_at,
       ifnull(paid_time < created_time, false) AS paid_at_corrected,
       trim(ifnull(w.country_code, ''), ' ') = '' AS country_filled,
       w.amount IS NULL AS amount_filled
FROM (
    SELECT *,
           CASE WHEN status_word IN ('pending', 'success') THEN status_word
                WHEN status_word IN ('refunded', 'refund', 'chargeback') THEN 'refunded'
                ELSE 'failed' END AS outcome
    FROM winning_payments
) AS w
