-- App id to app name exactly as written; the greatest line_no wins.
WITH fields AS (SELECT line_no, string_split(line, chr(9)) AS f FROM app_lines),
dict AS (SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM fields WHERE len(f) >= 5 GROUP BY f[5])
SELECT appid, appname FROM dict
