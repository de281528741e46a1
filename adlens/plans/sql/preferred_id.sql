-- The first non-blank id in preference order, or NULL.
SELECT sessionid, coalesce(CASE WHEN NOT (imei IS NULL OR regexp_full_match(imei, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'TM: ' || imei END, CASE WHEN NOT (mac IS NULL OR regexp_full_match(mac, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'MC: ' || mac END, CASE WHEN NOT (idfa IS NULL OR regexp_full_match(idfa, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'ID: ' || idfa END, CASE WHEN NOT (openudid IS NULL OR regexp_full_match(openudid, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'OD: ' || openudid END, CASE WHEN NOT (androidid IS NULL OR regexp_full_match(androidid, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'AOD: ' || androidid END, CASE WHEN NOT (imeimd5 IS NULL OR regexp_full_match(imeimd5, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'TMM: ' || imeimd5 END, CASE WHEN NOT (macmd5 IS NULL OR regexp_full_match(macmd5, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'MCM: ' || macmd5 END, CASE WHEN NOT (idfamd5 IS NULL OR regexp_full_match(idfamd5, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'IDM: ' || idfamd5 END, CASE WHEN NOT (openudidmd5 IS NULL OR regexp_full_match(openudidmd5, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'ODM: ' || openudidmd5 END, CASE WHEN NOT (androididmd5 IS NULL OR regexp_full_match(androididmd5, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'AODM: ' || androididmd5 END, CASE WHEN NOT (imeisha1 IS NULL OR regexp_full_match(imeisha1, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'TMS: ' || imeisha1 END, CASE WHEN NOT (macsha1 IS NULL OR regexp_full_match(macsha1, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'MCS: ' || macsha1 END, CASE WHEN NOT (idfasha1 IS NULL OR regexp_full_match(idfasha1, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'IDS: ' || idfasha1 END, CASE WHEN NOT (openudidsha1 IS NULL OR regexp_full_match(openudidsha1, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'ODS: ' || openudidsha1 END, CASE WHEN NOT (androididsha1 IS NULL OR regexp_full_match(androididsha1, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'AODS: ' || androididsha1 END) AS preferred_id FROM ad_log
