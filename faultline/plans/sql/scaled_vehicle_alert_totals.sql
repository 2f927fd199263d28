, cells AS (
  SELECT v.vin, d.dtc, CAST(coalesce(a.x, 0) AS BIGINT) AS x
  FROM (SELECT DISTINCT vin FROM vehicle_population) v CROSS JOIN dtc_codes d
  LEFT JOIN (SELECT vin, dtc, count(*) AS x FROM alerts GROUP BY vin, dtc) a ON a.vin = v.vin AND a.dtc = d.dtc
), st AS (
  SELECT dtc, avg(x) AS mu, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd, stddev_pop(x) AS sdp FROM cells GROUP BY dtc
)
SELECT c.vin, c.dtc, c.x,
  CASE WHEN st.hi <> st.lo THEN round_even((c.x - st.mu) / (st.hi - st.lo), 3) END AS mean_norm,
  (c.x - st.mu) / (st.sd + 1e-100) AS z_samp,
  CASE WHEN st.sdp <> 0 THEN (c.x - st.mu) / st.sdp END AS z_pop
FROM cells c JOIN st USING (dtc)
