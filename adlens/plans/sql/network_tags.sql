-- Network tags counted over all rows.
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest([CASE networkmannername WHEN 'WIFI' THEN 'WIFI' WHEN '4G' THEN '4G D00020002' WHEN '3G' THEN '3G D00020003' WHEN '2G' THEN '2G D00020004' ELSE '其他 D00020005' END]) AS tag FROM ad_log) t
WHERE tag IS NOT NULL
GROUP BY tag
