WITH readings AS $last_meter_lines
FROM $grid_stage
