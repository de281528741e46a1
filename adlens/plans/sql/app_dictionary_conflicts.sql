-- App ids listed with more than one (trimmed) name: the latest name wins, the others are overridden.
WITH fields AS (SELECT line_no, string_split(line, chr(9)) AS f FROM app_lines),
entries AS (SELECT regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appid,
                   regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appname, line_no
            FROM fields WHERE len(f) >= 5),
g AS (SELECT appid, arg_max(appname, line_no) AS appname, list_sort(list_distinct(list(appname))) AS names,
             CAST(count(*) AS BIGINT) AS lines
      FROM entries GROUP BY appid)
SELECT appid, appname, list_filter(names, lambda n: n <> appname) AS overridden, lines
FROM g WHERE len(names) > 1
