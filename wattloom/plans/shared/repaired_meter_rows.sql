WITH readings AS $last_meter_lines
FROM $repair_stage
