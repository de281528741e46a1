-- App tags: blank or package-style names repaired from the untrimmed dictionary.
WITH fields AS (SELECT line_no, string_split(line, chr(9)) AS f FROM app_lines),
dict AS (SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM fields WHERE len(f) >= 5 GROUP BY f[5])
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences FROM (
    SELECT 'APP ' || CASE WHEN (l.appname IS NULL OR regexp_full_match(l.appname, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) OR contains(l.appname, 'com') THEN coalesce(d.appname, '未知') ELSE l.appname END AS tag
    FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid
) t GROUP BY tag
