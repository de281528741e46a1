-- Each row's non-empty ids in priority order, prefixed by kind.
SELECT sessionid, list_filter([CASE WHEN imei <> '' THEN 'TM: ' || imei END, CASE WHEN mac <> '' THEN 'MC: ' || mac END, CASE WHEN idfa <> '' THEN 'ID: ' || idfa END, CASE WHEN androidid <> '' THEN 'AOD: ' || androidid END, CASE WHEN openudid <> '' THEN 'OD: ' || openudid END, CASE WHEN imeimd5 <> '' THEN 'TMM: ' || imeimd5 END, CASE WHEN macmd5 <> '' THEN 'MCM: ' || macmd5 END, CASE WHEN idfamd5 <> '' THEN 'IDM: ' || idfamd5 END, CASE WHEN androididmd5 <> '' THEN 'AODM: ' || androididmd5 END, CASE WHEN openudidmd5 <> '' THEN 'ODM: ' || openudidmd5 END, CASE WHEN imeisha1 <> '' THEN 'TMS: ' || imeisha1 END, CASE WHEN macsha1 <> '' THEN 'MCS: ' || macsha1 END, CASE WHEN idfasha1 <> '' THEN 'IDS: ' || idfasha1 END, CASE WHEN androididsha1 <> '' THEN 'AODS: ' || androididsha1 END, CASE WHEN openudidsha1 <> '' THEN 'ODS: ' || openudidsha1 END], lambda x: x IS NOT NULL) AS ids FROM ad_log
