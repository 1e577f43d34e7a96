SELECT (rank() OVER (ORDER BY failure_rate DESC, payment_method))::INTEGER AS rank_no,
       * EXCLUDE failed_payments
FROM channel_failure_rate
