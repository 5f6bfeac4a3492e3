-- Count and date range of current matches per split (train, test, upcoming).
WITH cur AS (
  SELECT * FROM football_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY recorded_at DESC) = 1)
SELECT CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'upcoming'
            WHEN date < DATE '2022-01-01' THEN 'train' ELSE 'test' END AS split,
       CAST(count(*) AS BIGINT) AS matches, min(date) AS first_date, max(date) AS last_date
FROM cur GROUP BY 1
