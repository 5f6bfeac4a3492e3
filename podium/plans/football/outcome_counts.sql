-- Number and share of home wins, draws and away wins among played current matches.
WITH cur AS (
  SELECT * FROM football_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY recorded_at DESC) = 1),
played AS (SELECT * FROM cur WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT CASE WHEN home_score > away_score THEN 'Home Win' WHEN home_score = away_score THEN 'Draw'
            ELSE 'Away Win' END AS outcome,
       CAST(count(*) AS BIGINT) AS matches, count(*) / (SELECT count(*) FROM played) AS share
FROM played GROUP BY 1 ORDER BY matches DESC, outcome
