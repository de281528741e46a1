-- Per delivered file: kept lines, lines older than the file hour, unusable request times.
WITH k AS (
    SELECT source_file, CASE WHEN regexp_full_match(f[12], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(f[12], '%Y-%m-%d %H:%M:%S') END AS rt,
           try_strptime(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || lpad(regexp_extract(source_file, 'hour=([0-9]{1,2})', 1), 2, '0') || ':00:00', '%Y-%m-%d %H:%M:%S') AS fh
    FROM (SELECT *, string_split(line, ',') AS f FROM raw_log) r WHERE len(f) >= 85
)
SELECT source_file, CAST(count(*) AS BIGINT) AS kept_lines,
       CAST(count(*) FILTER (WHERE rt < fh) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE rt IS NULL) AS BIGINT) AS invalid_time_lines,
       CAST(max(CASE WHEN rt < fh THEN epoch(fh) - epoch(rt) END) AS BIGINT) AS max_lateness_seconds
FROM k GROUP BY source_file
