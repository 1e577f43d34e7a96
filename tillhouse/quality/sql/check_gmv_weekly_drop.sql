SELECT k.date_day, k.gmv_wow_pct
FROM daily_kpi AS k
SEMI JOIN daily_kpi AS later ON later.date_day > k.date_day
WHERE k.gmv_wow_pct < -0.3
