-- Profiles and total weight per tag over unified profiles.
WITH RECURSIVE dict AS (SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_lines) x WHERE len(f) >= 5 GROUP BY f[5]),
stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words),
cur AS (SELECT geohash,
       CASE WHEN strpos(packed, '|') > 0 THEN nullif(split_part(packed, '|', 1), '') ELSE nullif(packed, '') END AS address,
       list_filter(string_split(CASE WHEN strpos(packed, '|') > 0 THEN substr(packed, strpos(packed, '|') + 1) ELSE '' END, ';'), lambda x: x <> '') AS areas
FROM (SELECT geohash, arg_max(packed, (updated_at, packed)) AS packed FROM area_cache GROUP BY geohash) c),
tagged AS (
    SELECT r.sessionid, r.requestdate, list_filter([CASE WHEN imei <> '' THEN 'TM: ' || imei END, CASE WHEN mac <> '' THEN 'MC: ' || mac END, CASE WHEN idfa <> '' THEN 'ID: ' || idfa END, CASE WHEN androidid <> '' THEN 'AOD: ' || androidid END, CASE WHEN openudid <> '' THEN 'OD: ' || openudid END, CASE WHEN imeimd5 <> '' THEN 'TMM: ' || imeimd5 END, CASE WHEN macmd5 <> '' THEN 'MCM: ' || macmd5 END, CASE WHEN idfamd5 <> '' THEN 'IDM: ' || idfamd5 END, CASE WHEN androididmd5 <> '' THEN 'AODM: ' || androididmd5 END, CASE WHEN openudidmd5 <> '' THEN 'ODM: ' || openudidmd5 END, CASE WHEN imeisha1 <> '' THEN 'TMS: ' || imeisha1 END, CASE WHEN macsha1 <> '' THEN 'MCS: ' || macsha1 END, CASE WHEN idfasha1 <> '' THEN 'IDS: ' || idfasha1 END, CASE WHEN androididsha1 <> '' THEN 'AODS: ' || androididsha1 END, CASE WHEN openudidsha1 <> '' THEN 'ODS: ' || openudidsha1 END], lambda x: x IS NOT NULL) AS ids, list_filter([CASE WHEN adspacetype BETWEEN 1 AND 9 THEN 'LC ' || adspacetype WHEN adspacetype > 9 THEN 'LN ' || adspacetype END, CASE WHEN NOT (adspacetypename IS NULL OR regexp_full_match(adspacetypename, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'LN ' || adspacetypename END], lambda x: x IS NOT NULL) || ['APP ' || CASE WHEN (r.appname IS NULL OR regexp_full_match(r.appname, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) OR contains(r.appname, 'com') THEN coalesce(d.appname, '未知') ELSE r.appname END] || ['CN ' || adplatformproviderid] || [CASE client WHEN 1 THEN 'Android D00010001' WHEN 2 THEN 'IOS D00010002' WHEN 3 THEN 'WinPhone D00010003' ELSE '其他 D00010004' END] || [CASE networkmannername WHEN 'WIFI' THEN 'WIFI' WHEN '4G' THEN '4G D00020002' WHEN '3G' THEN '3G D00020003' WHEN '2G' THEN '2G D00020004' ELSE '其他 D00020005' END] || [CASE ispname WHEN '移动' THEN '移动 D00030001' WHEN '联通' THEN '联通 D00030002' WHEN '电信' THEN '电信 D00030003' ELSE '其他 D00030004' END] || list_transform(list_filter(coalesce(string_split(keywords, '|'), []), lambda w: NOT (w IS NULL OR regexp_full_match(w, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 10 AND NOT list_contains(s.words, w)), lambda w: 'K ' || w) || list_filter([CASE WHEN NOT (provincename IS NULL OR regexp_full_match(provincename, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'ZP ' || provincename END, CASE WHEN NOT (cityname IS NULL OR regexp_full_match(cityname, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'ZC ' || cityname END], lambda x: x IS NOT NULL) || coalesce(c.areas, CAST([] AS VARCHAR[])) AS tags
    FROM (SELECT * EXCLUDE (gx, gy, gcode), CASE WHEN lo2 IS NOT NULL AND la IS NOT NULL THEN substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 0) & 31) + 1 AS INTEGER), 1) END AS geohash FROM (SELECT *, (((((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gx) | ((gx) << 16)) & 281470681808895) | ((((gx) | ((gx) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1 | (((((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((gy) | ((gy) << 16)) & 281470681808895) | ((((gy) | ((gy) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) AS gcode FROM (SELECT *, CAST(least(greatest(floor((lo + 180) / 360 * 1048576), 0), 1048575) AS BIGINT) AS gx, CAST(least(greatest(floor((la + 90) / 180 * 1048576), 0), 1048575) AS BIGINT) AS gy FROM (SELECT *, CASE WHEN NOT (long IS NULL OR regexp_full_match(long, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT (lat IS NULL OR regexp_full_match(lat, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (lo BETWEEN 73 AND 136 AND la >= 3 AND la <= 54) THEN lo END AS lo2 FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS la FROM ad_log) a0) s0) s1) s2) r
    LEFT JOIN dict d ON r.appid = d.appid
    LEFT JOIN cur c ON r.geohash = c.geohash
    CROSS JOIN stop s
), obs AS (SELECT DISTINCT ids, tags FROM tagged WHERE len(ids) > 0), weights AS (
    SELECT ids[1] AS profile_id, e.tag, e.weight FROM (
        SELECT ids, unnest(list_transform(ids, lambda x: {'tag': x, 'weight': 0}) || list_transform(tags, lambda x: {'tag': x, 'weight': 1})) AS e FROM obs
    ) q
), edges AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM tagged WHERE len(ids) > 0),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (SELECT a, a FROM und UNION SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a),
comps AS (SELECT id, min(r) AS component FROM reach GROUP BY id), u AS (SELECT c.component AS profile_id, w.tag, CAST(sum(w.weight) AS BIGINT) AS weight FROM weights w JOIN comps c ON w.profile_id = c.id GROUP BY c.component, w.tag)
SELECT tag, CAST(count(DISTINCT profile_id) AS BIGINT) AS profiles, CAST(sum(weight) AS BIGINT) AS weight FROM u WHERE weight > 0 GROUP BY tag
