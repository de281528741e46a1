-- Each distinct in-box point with its 8-character geohash.
SELECT long, lat, geohash FROM (SELECT * EXCLUDE (gx, gy, gcode), CASE WHEN lo IS NOT NULL AND la IS NOT NULL THEN substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 0) & 31) + 1 AS INTEGER), 1) END AS geohash FROM (SELECT *, (((((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1 | (((((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) AS gcode FROM (SELECT *, CAST(least(greatest(floor((lo + 180) / 360 * 1048576), 0), 1048575) AS BIGINT) AS gx, CAST(least(greatest(floor((la + 90) / 180 * 1048576), 0), 1048575) AS BIGINT) AS gy FROM (SELECT long, lat, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS la FROM (SELECT DISTINCT long, lat FROM (SELECT long, lat, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS la FROM ad_log) p WHERE (lo BETWEEN 73 AND 136 AND la >= 3 AND la < 54)) p) s0) s1) s2) g
