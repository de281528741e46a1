-- Placeholders replaced key by key in binary order on the text produced so far.
WITH p AS (
    SELECT sheet_id, message,
           CASE WHEN json_valid(params) AND json_type(params) = 'OBJECT'
                THEN json_transform(params, '"MAP(VARCHAR, VARCHAR)"') END AS m
    FROM value_sheets
)
SELECT sheet_id,
       CASE WHEN m IS NULL OR len(map_keys(m)) = 0 THEN message
            ELSE list_reduce(list_sort(map_keys(m)), lambda acc, k: replace(acc, k, coalesce(m[k], '')), message) END AS text
FROM p
