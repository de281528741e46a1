-- Per numeric column, kept lines whose field is not a valid number.
WITH wide AS (SELECT CAST(count(*) AS BIGINT) AS kept_lines,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS advertisersid,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS adorderid,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS adcreativeid,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS adplatformproviderid,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS putinmodeltype,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS requestmode,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS adprice,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS adppprice,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[18], '[+-]?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS client,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[21], '[+-]?[0-9]+') AND TRY_CAST(f[21] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS pw,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[22], '[+-]?[0-9]+') AND TRY_CAST(f[22] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS ph,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[27], '[+-]?[0-9]+') AND TRY_CAST(f[27] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS ispid,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[29], '[+-]?[0-9]+') AND TRY_CAST(f[29] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS networkmannerid,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[31], '[+-]?[0-9]+') AND TRY_CAST(f[31] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS iseffective,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[32], '[+-]?[0-9]+') AND TRY_CAST(f[32] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS isbilling,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[33], '[+-]?[0-9]+') AND TRY_CAST(f[33] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS adspacetype,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[35], '[+-]?[0-9]+') AND TRY_CAST(f[35] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS devicetype,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[36], '[+-]?[0-9]+') AND TRY_CAST(f[36] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS processnode,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[37], '[+-]?[0-9]+') AND TRY_CAST(f[37] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS apptype,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[39], '[+-]?[0-9]+') AND TRY_CAST(f[39] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS paymode,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[40], '[+-]?[0-9]+') AND TRY_CAST(f[40] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS isbid,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[41], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS bidprice,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS winprice,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[43], '[+-]?[0-9]+') AND TRY_CAST(f[43] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS iswin,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[45], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS rate,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS cnywinprice,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[58], '[+-]?[0-9]+') AND TRY_CAST(f[58] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS isqualityapp,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS bidfloor,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[60], '[+-]?[0-9]+') AND TRY_CAST(f[60] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS aw,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[61], '[+-]?[0-9]+') AND TRY_CAST(f[61] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS ah,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[74], '[+-]?[0-9]+') AND TRY_CAST(f[74] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS iptype,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[75], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS initbidprice,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS adpayment,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[77], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS agentrate,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[78], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS lomarkrate,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(f[79], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false)) AS BIGINT) AS adxrate,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f[85], '[+-]?[0-9]+') AND TRY_CAST(f[85] AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS mediatype
    FROM (SELECT *, string_split(line, ',') AS f FROM raw_log) r WHERE len(f) >= 85)
SELECT column_name, bad_values, kept_lines FROM wide UNPIVOT (bad_values FOR column_name IN (advertisersid, adorderid, adcreativeid, adplatformproviderid, putinmodeltype, requestmode, adprice, adppprice, client, pw, ph, ispid, networkmannerid, iseffective, isbilling, adspacetype, devicetype, processnode, apptype, paymode, isbid, bidprice, winprice, iswin, rate, cnywinprice, isqualityapp, bidfloor, aw, ah, iptype, initbidprice, adpayment, agentrate, lomarkrate, adxrate, mediatype))
