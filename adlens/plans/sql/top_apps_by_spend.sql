-- The 20 dictionary app names with the highest independent spend; ties by name.
WITH fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_lines
), entries AS (
    SELECT regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appid,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appname,
           line_no
    FROM fields WHERE len(f) >= 5
), dict AS (
    SELECT appid, arg_max(appname, line_no) AS appname FROM entries GROUP BY appid
), named AS (
    SELECT d.appname, l.* EXCLUDE (appname) FROM ad_log l JOIN dict d ON l.appid = d.appid
), per_app AS (
    SELECT appname,
           coalesce(sum(winprice / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1), 0.0) AS dsp_spend,
           CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions
    FROM named WHERE appname IS NOT NULL GROUP BY appname
)
SELECT CAST(row_number() OVER (ORDER BY dsp_spend DESC, appname) AS INTEGER) AS rank, appname, dsp_spend, impressions
FROM per_app
QUALIFY rank <= 20
