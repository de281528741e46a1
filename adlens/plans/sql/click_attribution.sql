-- Each click with the latest impression of its person and advertiser that is not after it.
WITH RECURSIVE lists AS (SELECT DISTINCT list_filter([CASE WHEN imei <> '' THEN 'TM: ' || imei END, CASE WHEN mac <> '' THEN 'MC: ' || mac END, CASE WHEN idfa <> '' THEN 'ID: ' || idfa END, CASE WHEN androidid <> '' THEN 'AOD: ' || androidid END, CASE WHEN openudid <> '' THEN 'OD: ' || openudid END, CASE WHEN imeimd5 <> '' THEN 'TMM: ' || imeimd5 END, CASE WHEN macmd5 <> '' THEN 'MCM: ' || macmd5 END, CASE WHEN idfamd5 <> '' THEN 'IDM: ' || idfamd5 END, CASE WHEN androididmd5 <> '' THEN 'AODM: ' || androididmd5 END, CASE WHEN openudidmd5 <> '' THEN 'ODM: ' || openudidmd5 END, CASE WHEN imeisha1 <> '' THEN 'TMS: ' || imeisha1 END, CASE WHEN macsha1 <> '' THEN 'MCS: ' || macsha1 END, CASE WHEN idfasha1 <> '' THEN 'IDS: ' || idfasha1 END, CASE WHEN androididsha1 <> '' THEN 'AODS: ' || androididsha1 END, CASE WHEN openudidsha1 <> '' THEN 'ODS: ' || openudidsha1 END], lambda x: x IS NOT NULL) AS ids FROM ad_log),
pairs AS (SELECT DISTINCT a, b FROM (SELECT unnest(ids) AS a, ids FROM lists) x, unnest(x.ids) AS t(b) WHERE a <> b),
hubs AS (SELECT a AS id, CAST(count(*) AS BIGINT) AS linked FROM pairs GROUP BY a HAVING count(*) >= 100),
hub_list AS (SELECT coalesce(list(id), []) AS hl FROM hubs),
reduced AS (SELECT ids AS full_ids, list_filter(ids, lambda x: NOT list_contains(hl, x)) AS ids FROM lists CROSS JOIN hub_list),
edges AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM reduced WHERE len(ids) > 0),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (SELECT a, a FROM und UNION SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a),
comps AS (SELECT id, min(r) AS component FROM reach GROUP BY id),
persons AS (SELECT full_ids, component AS person FROM reduced JOIN comps ON reduced.ids[1] = comps.id),
rows AS (SELECT l.*, p.person FROM (SELECT *, list_filter([CASE WHEN imei <> '' THEN 'TM: ' || imei END, CASE WHEN mac <> '' THEN 'MC: ' || mac END, CASE WHEN idfa <> '' THEN 'ID: ' || idfa END, CASE WHEN androidid <> '' THEN 'AOD: ' || androidid END, CASE WHEN openudid <> '' THEN 'OD: ' || openudid END, CASE WHEN imeimd5 <> '' THEN 'TMM: ' || imeimd5 END, CASE WHEN macmd5 <> '' THEN 'MCM: ' || macmd5 END, CASE WHEN idfamd5 <> '' THEN 'IDM: ' || idfamd5 END, CASE WHEN androididmd5 <> '' THEN 'AODM: ' || androididmd5 END, CASE WHEN openudidmd5 <> '' THEN 'ODM: ' || openudidmd5 END, CASE WHEN imeisha1 <> '' THEN 'TMS: ' || imeisha1 END, CASE WHEN macsha1 <> '' THEN 'MCS: ' || macsha1 END, CASE WHEN idfasha1 <> '' THEN 'IDS: ' || idfasha1 END, CASE WHEN androididsha1 <> '' THEN 'AODS: ' || androididsha1 END, CASE WHEN openudidsha1 <> '' THEN 'ODS: ' || openudidsha1 END], lambda x: x IS NOT NULL) AS full_ids FROM ad_log) l LEFT JOIN persons p ON l.full_ids = p.full_ids),
timed AS (SELECT sessionid, advertisersid, person, requestmode,
                 CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(requestdate AS TIMESTAMP) END AS t
          FROM rows WHERE requestmode IN (2, 3) AND iseffective = 1),
clicks AS (SELECT row_number() OVER () AS n, * FROM timed WHERE requestmode = 3),
best AS (SELECT n, max((i.t, i.sessionid)) AS b FROM clicks c JOIN timed i
         ON i.requestmode = 2 AND i.person = c.person AND i.advertisersid = c.advertisersid AND i.t <= c.t GROUP BY n)
SELECT c.sessionid, c.advertisersid, c.person, b[2] AS impression_sessionid, CAST(date_diff('second', b[1], c.t) AS BIGINT) AS delay_seconds
FROM clicks c LEFT JOIN best USING (n)
