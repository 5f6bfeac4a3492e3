-- Unplayed current matches as margin-model requests with the sorted tournament code.
WITH cur AS (
  SELECT * FROM football_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY recorded_at DESC) = 1), codes AS (
  SELECT tournament, CAST(row_number() OVER (ORDER BY tournament COLLATE "binary") - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT tournament FROM cur WHERE tournament IS NOT NULL))
SELECT c.match_id, strftime(c.date, '%Y-%m-%d') AS date, coalesce(c.home_team, 'Unknown') AS home_team,
       coalesce(c.away_team, 'Unknown') AS away_team, 0 AS home_score, 0 AS away_score,
       k.code AS tournament_code, coalesce(c.city, 'Unknown') AS city, coalesce(c.country, 'Unknown') AS country,
       coalesce(c.neutral, true) AS neutral, 0 AS goal_diff
FROM cur c LEFT JOIN codes k USING (tournament)
WHERE c.home_score IS NULL OR c.away_score IS NULL
