-- Lines with fewer than 85 comma-separated fields.
SELECT source_file, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS field_count, line
FROM raw_log WHERE len(string_split(line, ',')) < 85
