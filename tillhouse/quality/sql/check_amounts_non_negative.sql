SELECT payment_id, amount, amount_usd FROM priced_payments WHERE least(amount, amount_usd) < 0
