SELECT (rank() OVER (ORDER BY net_gmv_usd DESC NULLS LAST, country_code))::INTEGER AS rank_no,
       country_code, gmv_usd, net_gmv_usd
FROM gmv_by_country
QUALIFY rank_no <= 5
