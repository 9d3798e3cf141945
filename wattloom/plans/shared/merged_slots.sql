WITH readings AS $upsert_meter_updates
FROM $grid_stage
