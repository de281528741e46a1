-- Carrier tags counted over all rows.
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest([CASE ispname WHEN '移动' THEN '移动 D00030001' WHEN '联通' THEN '联通 D00030002' WHEN '电信' THEN '电信 D00030003' ELSE '其他 D00030004' END]) AS tag FROM ad_log) t
WHERE tag IS NOT NULL
GROUP BY tag
