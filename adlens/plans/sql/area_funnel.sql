-- Independent funnel per business area; a row counts once per distinct area, rows without one in NULL.
WITH cur AS (SELECT geohash,
       CASE WHEN strpos(packed, '|') > 0 THEN nullif(split_part(packed, '|', 1), '') ELSE nullif(packed, '') END AS address,
       list_filter(string_split(CASE WHEN strpos(packed, '|') > 0 THEN substr(packed, strpos(packed, '|') + 1) ELSE '' END, ';'), lambda x: x <> '') AS areas
FROM (SELECT geohash, arg_max(packed, (updated_at, packed)) AS packed FROM area_cache GROUP BY geohash) c),
cells AS (SELECT r.*, coalesce(c.areas, CAST([] AS VARCHAR[])) AS areas FROM (SELECT * EXCLUDE (gx, gy, gcode), CASE WHEN lo2 IS NOT NULL AND la IS NOT NULL THEN substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 0) & 31) + 1 AS INTEGER), 1) END AS geohash FROM (SELECT *, (((((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1 | (((((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) AS gcode FROM (SELECT *, CAST(least(greatest(floor((lo + 180) / 360 * 1048576), 0), 1048575) AS BIGINT) AS gx, CAST(least(greatest(floor((la + 90) / 180 * 1048576), 0), 1048575) AS BIGINT) AS gy FROM (SELECT *, CASE WHEN NOT (long IS NULL OR regexp_full_match(long, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT (lat IS NULL OR regexp_full_match(lat, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (lo BETWEEN 73 AND 136 AND la >= 3 AND la <= 54) THEN lo END AS lo2 FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS la FROM ad_log) a0) s0) s1) s2) r LEFT JOIN cur c ON r.geohash = c.geohash),
exploded AS (
    SELECT * EXCLUDE (areas), unnest(list_distinct(areas)) AS area FROM cells WHERE len(list_distinct(areas)) > 0
    UNION ALL
    SELECT * EXCLUDE (areas), NULL AS area FROM cells WHERE len(list_distinct(areas)) = 0
)
SELECT area,
       CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
       CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_requests,
       CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
       CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bids,
       CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
       coalesce(sum(winprice / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1), 0.0) AS dsp_spend,
       coalesce(sum(adpayment / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1), 0.0) AS dsp_cost
FROM exploded GROUP BY area
