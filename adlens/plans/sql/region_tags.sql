-- Province and city tags counted over all rows.
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest([CASE WHEN NOT (provincename IS NULL OR regexp_full_match(provincename, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'ZP ' || provincename END, CASE WHEN NOT (cityname IS NULL OR regexp_full_match(cityname, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'ZC ' || cityname END]) AS tag FROM ad_log) t
WHERE tag IS NOT NULL
GROUP BY tag
