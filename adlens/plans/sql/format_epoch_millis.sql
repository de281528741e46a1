-- Epoch-millisecond text as UTC yyyy-MM-dd HH:mm:ss; '' stays ''.
SELECT sessionid, callbackdate,
       CASE WHEN callbackdate = '' THEN ''
            WHEN regexp_full_match(callbackdate, '[+-]?[0-9]+') THEN strftime(make_timestamp(TRY_CAST(callbackdate AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S')
       END AS callback_time
FROM ad_log
