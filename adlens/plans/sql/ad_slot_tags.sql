-- Ad slot tags counted over all rows.
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest([CASE WHEN adspacetype BETWEEN 1 AND 9 THEN 'LC ' || adspacetype WHEN adspacetype > 9 THEN 'LN ' || adspacetype END, CASE WHEN NOT (adspacetypename IS NULL OR regexp_full_match(adspacetypename, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'LN ' || adspacetypename END]) AS tag FROM ad_log) t
WHERE tag IS NOT NULL
GROUP BY tag
