FROM $monthly_balance
QUALIFY sum(slots) OVER (PARTITION BY area_id, year) = (
    epoch_us(make_timestamptz(year + 1, 1, 1, 0, 0, 0, 'Europe/Helsinki'))
    - epoch_us(make_timestamptz(year, 1, 1, 0, 0, 0, 'Europe/Helsinki'))) // 900000000
