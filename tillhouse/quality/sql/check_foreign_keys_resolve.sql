SELECT *
FROM (
    SELECT payment_id,
           (user_key IN (SELECT user_key FROM dim_user)) IS NOT TRUE AS user_missing,
           (merchant_key IN (SELECT merchant_key FROM dim_merchant)) IS NOT TRUE AS merchant_missing,
           (date_key IN (SELECT date_key FROM dim_date)) IS NOT TRUE AS date_missing,
           (currency_key IN (SELECT currency_key FROM dim_currency)) IS NOT TRUE AS currency_missing
    FROM fct_payments
)
WHERE user_missing OR merchant_missing OR date_missing OR currency_missing
