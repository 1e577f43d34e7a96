SELECT *,
       round((100 - 100 * daily_gmv_usd / nullif(fixed_gmv_usd, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS fx_difference_pct
FROM (
    SELECT bronze_rows, duplicate_rows_removed, dirty_rows_pct,
           (SELECT gmv_usd FROM currency_rate_impact WHERE rate_strategy = 'fixed_latest')
               AS fixed_gmv_usd,
           (SELECT gmv_usd FROM currency_rate_impact WHERE rate_strategy = 'daily_rate')
               AS daily_gmv_usd
    FROM data_quality_audit
)
