-- Raw bars with an implausible close.
FROM bronze_daily_prices WHERE close NOT BETWEEN 0.1 AND 1000
