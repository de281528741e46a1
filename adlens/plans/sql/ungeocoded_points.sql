-- In-box points with no ok reply, and their failed reply count.
SELECT p.long, p.lat, CAST(coalesce(r.failed, 0) AS BIGINT) AS failed_replies
FROM (SELECT DISTINCT long, lat FROM (SELECT long, lat, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS la FROM ad_log) p WHERE (lo BETWEEN 73 AND 136 AND la >= 3 AND la < 54)) p LEFT JOIN (
    SELECT lng, lat, bool_or(ok) AS any_ok, count(*) FILTER (WHERE NOT ok) AS failed
    FROM (SELECT *,
       coalesce(http_status = 200 AND CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.status') AS INTEGER) = 0 END, false) AS ok
FROM (SELECT *, CASE WHEN regexp_matches(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$') THEN regexp_extract(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$', 1) ELSE body END AS j FROM (SELECT * FROM geo_responses) r0) r1) d GROUP BY lng, lat
) r ON p.long = r.lng AND p.lat = r.lat
WHERE NOT coalesce(r.any_ok, false)
