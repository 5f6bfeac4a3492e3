-- Complete current matches with a sorted tournament code and goal difference.
WITH cur AS (
  SELECT * FROM football_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY recorded_at DESC) = 1), codes AS (
  SELECT tournament, CAST(row_number() OVER (ORDER BY tournament COLLATE "binary") - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT tournament FROM cur WHERE tournament IS NOT NULL))
SELECT c.match_id, c.date, c.home_team, c.away_team, c.home_score, c.away_score, k.code AS tournament_code,
       c.city, c.country, c.neutral, CAST(c.home_score - c.away_score AS INTEGER) AS goal_diff
FROM cur c JOIN codes k USING (tournament)
WHERE c.date IS NOT NULL AND c.home_team IS NOT NULL AND c.away_team IS NOT NULL AND c.home_score IS NOT NULL
  AND c.away_score IS NOT NULL AND c.city IS NOT NULL AND c.country IS NOT NULL AND c.neutral IS NOT NULL
