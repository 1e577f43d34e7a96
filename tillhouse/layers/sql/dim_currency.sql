SELECT rank() OVER (ORDER BY currency_code, written_code) AS currency_key,
       * EXCLUDE (rate_strategy, written_code)
FROM cleaned_currencies
