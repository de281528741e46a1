-- App id to app name, both trimmed of characters up to U+0020; the greatest line_no wins.
WITH fields AS (SELECT line_no, string_split(line, chr(9)) AS f FROM app_lines),
entries AS (SELECT regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appid,
                   regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appname, line_no
            FROM fields WHERE len(f) >= 5)
SELECT appid, arg_max(appname, line_no) AS appname FROM entries GROUP BY appid
