-- Code of every distinct tournament name in code-point order.
WITH cur AS (
  SELECT * FROM football_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY recorded_at DESC) = 1), codes AS (
  SELECT tournament, CAST(row_number() OVER (ORDER BY tournament COLLATE "binary") - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT tournament FROM cur WHERE tournament IS NOT NULL))
SELECT tournament, code FROM codes
