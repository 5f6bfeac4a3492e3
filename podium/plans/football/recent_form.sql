-- Mean points and goal margin over each side's last five earlier played matches.
WITH cur AS (
  SELECT * FROM football_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY recorded_at DESC) = 1), al AS (SELECT DISTINCT ON (old_name) old_name, new_name FROM team_aliases),
m AS (
  SELECT c.match_id, c.date, coalesce(a1.new_name, c.home_team) AS home_team,
         coalesce(a2.new_name, c.away_team) AS away_team, c.home_score, c.away_score,
         c.tournament, c.city, c.country, c.neutral
  FROM cur c LEFT JOIN al a1 ON a1.old_name = c.home_team LEFT JOIN al a2 ON a2.old_name = c.away_team),
long AS (
  SELECT match_id, date, 0 AS side, home_team AS team,
         home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team AS counted,
         CASE WHEN home_score > away_score THEN 3.0 WHEN home_score = away_score THEN 1.0 ELSE 0.0 END AS pts,
         CAST(home_score - away_score AS DOUBLE) AS margin
  FROM m
  UNION ALL
  SELECT match_id, date, 1, away_team,
         home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team,
         CASE WHEN away_score > home_score THEN 3.0 WHEN home_score = away_score THEN 1.0 ELSE 0.0 END,
         CAST(away_score - home_score AS DOUBLE)
  FROM m),
after AS (
  SELECT team, date, match_id, side, 1 AS kind,
         avg(pts) OVER w AS pts5, avg(margin) OVER w AS margin5
  FROM long WHERE counted
  WINDOW w AS (PARTITION BY team ORDER BY date, match_id, side ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
probe AS (
  SELECT team, date, match_id, side, 0 AS kind, NULL::DOUBLE AS pts5, NULL::DOUBLE AS margin5 FROM long),
seqd AS (
  SELECT *, last_value(pts5 IGNORE NULLS) OVER v AS f_pts, last_value(margin5 IGNORE NULLS) OVER v AS f_margin
  FROM (SELECT * FROM after UNION ALL SELECT * FROM probe)
  WINDOW v AS (PARTITION BY team ORDER BY date, match_id, kind, side ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
sides AS (SELECT match_id, side, coalesce(f_pts, 1.0) AS p, coalesce(f_margin, 0.0) AS g FROM seqd WHERE kind = 0)
SELECT match_id,
       max(CASE WHEN side = 0 THEN p END) AS home_form_points, max(CASE WHEN side = 1 THEN p END) AS away_form_points,
       max(CASE WHEN side = 0 THEN g END) AS home_form_margin, max(CASE WHEN side = 1 THEN g END) AS away_form_margin
FROM sides GROUP BY match_id
