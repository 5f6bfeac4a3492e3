-- Codes by first appearance in the first 100 delivered records, applied to unplayed matches.
WITH cur AS (
  SELECT * FROM football_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY recorded_at DESC) = 1),
sample AS (SELECT tournament, recorded_at, match_id FROM football_results ORDER BY recorded_at, match_id LIMIT 100),
vocab AS (
  SELECT tournament, CAST(row_number() OVER (ORDER BY fr, fm, tournament) - 1 AS INTEGER) AS code
  FROM (SELECT tournament, arg_min(recorded_at, (recorded_at, match_id)) AS fr,
               arg_min(match_id, (recorded_at, match_id)) AS fm
        FROM sample WHERE tournament IS NOT NULL GROUP BY tournament))
SELECT c.match_id, c.tournament, CAST(coalesce(v.code, 0) AS INTEGER) AS code, v.code IS NOT NULL AS in_sample
FROM cur c LEFT JOIN vocab v USING (tournament)
WHERE c.home_score IS NULL OR c.away_score IS NULL
