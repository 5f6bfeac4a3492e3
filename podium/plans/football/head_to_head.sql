-- Record of all earlier played meetings of the two teams of every current match.
WITH latest AS (
  SELECT DISTINCT ON (match_id) * FROM football_results ORDER BY match_id, recorded_at DESC
), matches AS (
  SELECT match_id, date, home_score, away_score,
         coalesce(h.new_name, home_team) AS home, coalesce(a.new_name, away_team) AS away
  FROM latest
  LEFT JOIN team_aliases h ON h.old_name = home_team
  LEFT JOIN team_aliases a ON a.old_name = away_team
), earlier AS (
  SELECT m.match_id, (e.home_score - e.away_score) * CASE WHEN e.home = m.home THEN 1 ELSE -1 END AS ahead
  FROM matches m
  JOIN matches e
    ON least(m.home, m.away) = least(e.home, e.away) AND greatest(m.home, m.away) = greatest(e.home, e.away)
   AND (e.date, e.match_id) < (m.date, m.match_id)
  WHERE m.home <> m.away AND e.home_score IS NOT NULL AND e.away_score IS NOT NULL
)
SELECT match_id, count(ahead) AS meetings, count(*) FILTER (ahead > 0) AS home_wins, count(*) FILTER (ahead = 0) AS draws,
       count(*) FILTER (ahead < 0) AS away_wins, coalesce(sum(ahead), 0)::BIGINT AS goal_diff
FROM matches LEFT JOIN earlier USING (match_id)
GROUP BY match_id
