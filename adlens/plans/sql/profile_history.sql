-- Every profile's text in every run, compared with the run before.
WITH runs AS (SELECT DISTINCT run_ts FROM profile_runs WHERE run_ts IS NOT NULL),
ids AS (SELECT DISTINCT profile_id FROM profile_runs),
texts AS (SELECT run_ts, profile_id, max(text) AS text FROM profile_runs GROUP BY ALL),
grid AS (SELECT i.profile_id, r.run_ts, t.text, lag(t.text) OVER (PARTITION BY i.profile_id ORDER BY r.run_ts) AS previous_text
  FROM ids i CROSS JOIN runs r LEFT JOIN texts t ON t.run_ts = r.run_ts AND t.profile_id IS NOT DISTINCT FROM i.profile_id)
SELECT profile_id, run_ts, CASE WHEN previous_text IS NULL THEN 'new' WHEN text IS NULL THEN 'gone' ELSE 'changed' END AS status, previous_text, text
FROM grid WHERE text IS DISTINCT FROM previous_text
