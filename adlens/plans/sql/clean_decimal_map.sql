-- JSON objects of decimal text to clean decimal maps; bad JSON gives NULL.
WITH m AS (
    SELECT sheet_id,
           CASE WHEN json_valid(json_data) AND json_type(json_data) = 'OBJECT'
                THEN json_transform(json_data, '"MAP(VARCHAR, VARCHAR)"') END AS raw
    FROM value_sheets
)
SELECT sheet_id,
       CASE WHEN raw IS NOT NULL THEN map_from_entries(list_transform(
           list_filter(map_entries(raw), lambda e: e.value IS NOT NULL AND e.value <> ''),
           lambda e: {'key': e.key, 'value': TRY_CAST(regexp_replace(e.value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38, 18))})) END AS "values"
FROM m
