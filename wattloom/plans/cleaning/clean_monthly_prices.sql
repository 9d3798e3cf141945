SELECT * EXCLUDE (priced_hours) FROM $stream_monthly_prices
