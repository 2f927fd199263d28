-- after cleaned_alerts
, active AS (SELECT DISTINCT vin, dtc, ts FROM alerts WHERE status = 'Y'),
steps AS (SELECT *, lag(ts) OVER (PARTITION BY vin ORDER BY ts) AS before FROM active),
runs AS (
  SELECT vin, dtc, ts, sum(CASE WHEN before IS NULL OR ts > before + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY vin ORDER BY ts RANGE UNBOUNDED PRECEDING) AS episode
  FROM steps
),
ends AS (SELECT vin, episode, CAST(max(ts) AS DATE) AS day FROM runs GROUP BY ALL),
part_dates AS (
  SELECT DISTINCT vin, CAST(coalesce(try_strptime(claim_reg_date, '%m/%d/%Y'), try_strptime(claim_reg_date, '%Y-%m-%d')) AS DATE) AS reg_date
  FROM warranty_claims
  WHERE TRY_CAST(regexp_extract(replace(tot_claim_payment_usd, ',', '.'), '^[^\s]*') AS DOUBLE) > 1000
),
outcome AS (
  SELECT e.vin, e.episode, EXISTS (SELECT 1 FROM part_dates p WHERE p.vin = e.vin AND date_diff('day', e.day, p.reg_date) BETWEEN 1 AND 30) AS followed
  FROM ends e
),
firsts AS (SELECT vin, episode, dtc, min(ts) AS ts FROM runs GROUP BY ALL),
held AS (
  WITH RECURSIVE longer AS (
    SELECT vin, episode, ts, dtc AS sequence, 1 AS codes FROM firsts
    UNION ALL
    SELECT l.vin, l.episode, f.ts, l.sequence || '>' || f.dtc, l.codes + 1
    FROM longer l JOIN firsts f ON f.vin = l.vin AND f.episode = l.episode AND f.ts > l.ts
  )
  SELECT * FROM longer
)
SELECT h.sequence, h.codes, count(*) AS episodes, count(*) FILTER (o.followed) AS followed,
       (count(*) FILTER (o.followed) / count(*)) / nullif((SELECT avg(CAST(followed AS INT)) FROM outcome), 0) AS lift
FROM held h JOIN outcome o ON o.vin = h.vin AND o.episode = h.episode
GROUP BY h.sequence, h.codes
HAVING 100 * count(*) >= (SELECT count(*) FROM outcome)
