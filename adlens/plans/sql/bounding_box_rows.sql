-- Log rows inside the service box (latitude 54 outside); coordinates as stored.
SELECT sessionid, long, lat FROM (SELECT sessionid, long, lat, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS la FROM ad_log) t WHERE (lo BETWEEN 73 AND 136 AND la >= 3 AND la < 54)
