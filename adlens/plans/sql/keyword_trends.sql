-- Keyword tags counted per request day; unusable request times share the NULL day.
SELECT CAST(CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                 THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day,
       'K ' || w AS tag, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT requestdate, unnest(string_split(keywords, '|')) AS w FROM ad_log WHERE keywords IS NOT NULL) t
WHERE NOT (w IS NULL OR regexp_full_match(w, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*'))
  AND length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 10
  AND w NOT IN (SELECT word FROM stop_words)
GROUP BY 1, 2
