-- Raw bars whose open or close lies outside their low and high.
FROM bronze_daily_prices WHERE low > least(open, close) OR high < greatest(open, close)
