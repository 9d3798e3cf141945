SELECT area_id, local_date, unnest(['consumption', 'production']) AS series,
    unnest([consumption_7d, production_7d]) AS r
FROM $rolling_supply_demand
