SELECT area_id, file_name, count(*) AS row_count,
    count(*) FILTER (time_state = 'missing') AS missing_times,
    count(*) FILTER (time_state = 'junk') AS junk_times, junk_times = 0 AS passed,
    min(line_no) FILTER (time_state = 'junk') AS first_junk_line,
    arg_min(start_time, line_no) FILTER (time_state = 'junk') AS first_junk_text
FROM $typed_meter_lines
GROUP BY area_id, file_name
