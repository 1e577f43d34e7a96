SELECT replace(d::VARCHAR, '-', '')::INTEGER AS date_key,
       d AS date_day,
       extract('year' FROM d)::INTEGER AS year,
       extract('month' FROM d)::INTEGER AS month,
       strftime(d, '%B') AS month_name,
       extract('quarter' FROM d)::INTEGER AS quarter,
       extract('day' FROM d)::INTEGER AS day_of_month,
       (isodow(d) % 7)::INTEGER AS day_of_week,
       strftime(d, '%A') AS day_name,
       isodow(d) > 5 AS is_weekend,
       day(d) = 1 AS is_month_start,
       day(d + 1) = 1 AS is_month_end
FROM (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INTEGER AS d
    FROM (SELECT min(created_at)::DATE AS first_day, max(created_at)::DATE AS last_day
          FROM silver_payments)
)
