-- Every log row with its dictionary name and its blank-filled name.
WITH fields AS (SELECT line_no, string_split(line, chr(9)) AS f FROM app_lines),
entries AS (SELECT regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appid,
                   regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appname, line_no
            FROM fields WHERE len(f) >= 5),
dict AS (SELECT appid, arg_max(appname, line_no) AS appname FROM entries GROUP BY appid)
SELECT l.sessionid, l.appid, d.appname AS dict_name,
       CASE WHEN l.appname IS NULL OR regexp_full_match(l.appname, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
            THEN d.appname ELSE l.appname END AS filled_name
FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid
