-- Independent funnel per dictionary app name (always replaced; misses form one NULL group).
WITH fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_lines
), entries AS (
    SELECT regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appid,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appname,
           line_no
    FROM fields WHERE len(f) >= 5
), dict AS (
    SELECT appid, arg_max(appname, line_no) AS appname FROM entries GROUP BY appid
)
SELECT appname,
       CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
       CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_requests,
       CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
       CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bids,
       CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
       coalesce(sum(winprice / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1), 0.0) AS dsp_spend,
       coalesce(sum(adpayment / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1), 0.0) AS dsp_cost
FROM (SELECT l.* EXCLUDE (appname), d.appname FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid) t
GROUP BY appname
