SELECT bronze_rows, dirty_rows_pct, ifnull(dirty_rows_pct <= 5, true) AS passed
FROM data_quality_audit
