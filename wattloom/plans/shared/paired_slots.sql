WITH slots AS $meter_slots
FROM $pair_stage
