-- One area entry per geohash from the points with a reply; ok first, then greatest long, then lat.
SELECT geohash, arg_max(long, (ok, long, lat)) AS long, arg_max(lat, (ok, long, lat)) AS lat,
       arg_max(ok, (ok, long, lat)) AS ok, arg_max(address, (ok, long, lat)) AS address, arg_max(areas, (ok, long, lat)) AS areas
FROM (SELECT * EXCLUDE (gx, gy, gcode), CASE WHEN lo IS NOT NULL AND la IS NOT NULL THEN substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 0) & 31) + 1 AS INTEGER), 1) END AS geohash FROM (SELECT *, (((((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1 | (((((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) AS gcode FROM (SELECT *, CAST(least(greatest(floor((lo + 180) / 360 * 1048576), 0), 1048575) AS BIGINT) AS gx, CAST(least(greatest(floor((la + 90) / 180 * 1048576), 0), 1048575) AS BIGINT) AS gy FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS la FROM (SELECT *, CASE WHEN ok THEN replace(json_extract_string(j, '$.result.formatted_address'), ',', ';') END AS address, CASE WHEN ok THEN
  CASE WHEN len(biz) > 0 THEN biz ELSE coalesce(flatten(list_transform(ptags, lambda t: list_filter(string_split(t, ';'), lambda x: x <> ''))), []) END
  ELSE CAST([] AS VARCHAR[]) END AS areas
FROM (SELECT *, coalesce(list_filter(regexp_split_to_array(CASE WHEN ok THEN json_extract_string(j, '$.result.business') END, '[,;]'), lambda x: x <> ''), []) AS biz,
             list_filter(pt, lambda x, i: x IS NOT NULL AND x <> '' AND list_position(pt, x) = i) AS ptags
      FROM (SELECT *, CASE WHEN ok THEN json_extract_string(j, '$.result.pois[*].tag') END AS pt FROM (SELECT *,
       coalesce(http_status = 200 AND CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.status') AS INTEGER) = 0 END, false) AS ok
FROM (SELECT *, CASE WHEN regexp_matches(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$') THEN regexp_extract(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$', 1) ELSE body END AS j FROM (SELECT * FROM (SELECT p.long, p.lat, b.http_status, b.body, b.fetched_at, coalesce(b.ok, false) AS ok
FROM (SELECT DISTINCT long, lat FROM (SELECT long, lat, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS la FROM ad_log) p WHERE (lo BETWEEN 73 AND 136 AND la >= 3 AND la < 54)) p LEFT JOIN (SELECT long, lat, arg_max(http_status, (ok, fetched_at, body, http_status)) AS http_status, arg_max(body, (ok, fetched_at, body, http_status)) AS body,
       arg_max(fetched_at, (ok, fetched_at, body, http_status)) AS fetched_at, bool_or(ok) AS ok
FROM (SELECT lng AS long, lat, http_status, body, fetched_at,
             coalesce(http_status = 200 AND CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.status') AS INTEGER) = 0 END, false) AS ok
      FROM (SELECT *, CASE WHEN regexp_matches(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$') THEN regexp_extract(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$', 1) ELSE body END AS j FROM geo_responses) g0) g1
GROUP BY long, lat) b ON p.long = b.long AND p.lat = b.lat) gp WHERE http_status IS NOT NULL) r0) r1) r2) r3) r4) dd) s0) s1) s2) hh
GROUP BY geohash
