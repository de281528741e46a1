-- Every geocoder reply decoded into ok, address and areas.
SELECT lng, lat, fetched_at, http_status, ok, address, areas FROM (SELECT *, CASE WHEN ok THEN replace(json_extract_string(j, '$.result.formatted_address'), ',', ';') END AS address, CASE WHEN ok THEN
  CASE WHEN len(biz) > 0 THEN biz ELSE coalesce(flatten(list_transform(ptags, lambda t: list_filter(string_split(t, ';'), lambda x: x <> ''))), []) END
  ELSE CAST([] AS VARCHAR[]) END AS areas
FROM (SELECT *, coalesce(list_filter(regexp_split_to_array(CASE WHEN ok THEN json_extract_string(j, '$.result.business') END, '[,;]'), lambda x: x <> ''), []) AS biz,
             list_filter(pt, lambda x, i: x IS NOT NULL AND x <> '' AND list_position(pt, x) = i) AS ptags
      FROM (SELECT *, CASE WHEN ok THEN json_extract_string(j, '$.result.pois[*].tag') END AS pt FROM (SELECT *,
       coalesce(http_status = 200 AND CASE WHEN json_valid(j) THEN TRY_CAST(json_extract(j, '$.status') AS INTEGER) = 0 END, false) AS ok
FROM (SELECT *, CASE WHEN regexp_matches(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$') THEN regexp_extract(body, '(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$', 1) ELSE body END AS j FROM (SELECT * FROM geo_responses) r0) r1) r2) r3) r4) d
