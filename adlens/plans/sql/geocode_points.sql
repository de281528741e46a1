-- Each in-box point with its chosen reply: ok first, then latest fetch, then greatest body.
SELECT p.long, p.lat, b.http_status, b.body, b.fetched_at, coalesce(b.ok, false) AS ok
FROM (SELECT DISTINCT long, lat FROM (SELECT long, lat, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS la FROM ad_log) p WHERE (lo BETWEEN 73 AND 136 AND la >= 3 AND la < 54)) p LEFT JOIN (SELECT long, lat, arg_max(http_status, (ok, fetched_at, body, http_status)) AS http_status, arg_max(body, (ok, fetched_at, body, http_status)) AS body,
       arg_max(fetched_at, (ok, fetched_at, body, http_status)) AS fetched_at, bool_or(ok) AS ok
FROM (SELECT lng AS long, lat, http_status, body, fetched_at,
             coalesce(http_status = 200 AND CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.status') AS INTEGER) = 0 END, false) AS ok
      FROM (SELECT *, CASE WHEN regexp_matches(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$') THEN regexp_extract(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$', 1) ELSE body END AS j FROM geo_responses) g0) g1
GROUP BY long, lat) b ON p.long = b.long AND p.lat = b.lat
