SELECT * FROM daily_payment_summary_after_deliveries
