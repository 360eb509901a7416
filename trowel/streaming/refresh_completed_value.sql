-- uses: contracts completed_value_daily
FROM completed_value_daily
