SELECT created_time::DATE AS date_day,
       count(*) AS silver_rows,
       sum(copies - 1)::BIGINT AS duplicate_rows_removed,
       sum(country_filled::INTEGER)::BIGINT AS country_filled_rows,
       sum(amount_filled::INTEGER)::BIGINT AS amount_filled_rows,
       sum(status_normalized::INTEGER)::BIGINT AS status_normalized_rows,
       sum(paid_at_corrected::INTEGER)::BIGINT AS paid_at_corrected_rows,
       count(w.amount) - count(amount_value) AS amount_unreadable_rows
FROM silver_payments
JOIN winning_payments AS w USING (payment_id)
JOIN (SELECT payment_id, count(*) AS copies FROM raw_payments GROUP BY ALL) USING (payment_id)
GROUP BY ALL
