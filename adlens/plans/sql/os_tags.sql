-- Operating system tags counted over all rows.
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest([CASE client WHEN 1 THEN 'Android D00010001' WHEN 2 THEN 'IOS D00010002' WHEN 3 THEN 'WinPhone D00010003' ELSE '其他 D00010004' END]) AS tag FROM ad_log) t
WHERE tag IS NOT NULL
GROUP BY tag
