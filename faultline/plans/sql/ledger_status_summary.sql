WITH x AS (SELECT 1)
SELECT calculation, count(*) AS vehicles, CAST(coalesce(sum(total_rows), 0) AS BIGINT) AS days,
       count(*) FILTER (WHERE total_rows IS NULL) AS missing_counts
FROM progress_ledger GROUP BY calculation
