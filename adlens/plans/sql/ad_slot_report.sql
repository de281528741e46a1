-- Independent funnel per ad slot type code and slot name.
SELECT adspacetype, adspacetypename,
       CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
       CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_requests,
       CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
       CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bids,
       CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
       coalesce(sum(winprice / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1), 0.0) AS dsp_spend,
       coalesce(sum(adpayment / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1), 0.0) AS dsp_cost
FROM ad_log
GROUP BY adspacetype, adspacetypename
