-- Latest valid record per match with current team names.
WITH valid AS (
  SELECT * FROM football_results
  WHERE (home_score IS NULL) = (away_score IS NULL)
    AND NOT coalesce(home_score < 0, false) AND NOT coalesce(away_score < 0, false)),
cur AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY recorded_at DESC) = 1),
al AS (SELECT DISTINCT ON (old_name) old_name, new_name FROM team_aliases),
m AS (
  SELECT c.match_id, c.date, coalesce(a1.new_name, c.home_team) AS home_team,
         coalesce(a2.new_name, c.away_team) AS away_team, c.home_score, c.away_score,
         c.tournament, c.city, c.country, c.neutral
  FROM cur c LEFT JOIN al a1 ON a1.old_name = c.home_team LEFT JOIN al a2 ON a2.old_name = c.away_team)
SELECT match_id, date, home_team, away_team, home_score, away_score, tournament, city, country, neutral,
       home_score IS NOT NULL AND away_score IS NOT NULL AS played
FROM m
