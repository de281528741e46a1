-- Ids and first-id rows per component.
WITH RECURSIVE idl AS (SELECT list_filter([CASE WHEN imei <> '' THEN 'TM: ' || imei END, CASE WHEN mac <> '' THEN 'MC: ' || mac END, CASE WHEN idfa <> '' THEN 'ID: ' || idfa END, CASE WHEN androidid <> '' THEN 'AOD: ' || androidid END, CASE WHEN openudid <> '' THEN 'OD: ' || openudid END, CASE WHEN imeimd5 <> '' THEN 'TMM: ' || imeimd5 END, CASE WHEN macmd5 <> '' THEN 'MCM: ' || macmd5 END, CASE WHEN idfamd5 <> '' THEN 'IDM: ' || idfamd5 END, CASE WHEN androididmd5 <> '' THEN 'AODM: ' || androididmd5 END, CASE WHEN openudidmd5 <> '' THEN 'ODM: ' || openudidmd5 END, CASE WHEN imeisha1 <> '' THEN 'TMS: ' || imeisha1 END, CASE WHEN macsha1 <> '' THEN 'MCS: ' || macsha1 END, CASE WHEN idfasha1 <> '' THEN 'IDS: ' || idfasha1 END, CASE WHEN androididsha1 <> '' THEN 'AODS: ' || androididsha1 END, CASE WHEN openudidsha1 <> '' THEN 'ODS: ' || openudidsha1 END], lambda x: x IS NOT NULL) AS ids FROM ad_log), edges AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM idl WHERE len(ids) > 0),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (SELECT a, a FROM und UNION SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a),
comps AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT component, CAST(count(*) AS BIGINT) AS ids, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows FROM comps LEFT JOIN (SELECT ids[1] AS pid, count(*) AS n FROM idl WHERE len(ids) > 0 GROUP BY ids[1]) r ON comps.id = r.pid GROUP BY component
