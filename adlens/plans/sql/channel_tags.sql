-- Channel tags counted over all rows.
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(['CN ' || adplatformproviderid]) AS tag FROM ad_log) t
WHERE tag IS NOT NULL
GROUP BY tag
