SELECT (rank() OVER (ORDER BY date_day DESC NULLS LAST))::INTEGER AS rank_no,
       date_day, gmv_usd, success_rate, gmv_wow_pct
FROM daily_kpi
QUALIFY rank_no <= 3
