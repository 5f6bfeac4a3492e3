-- What both players of every match had done in strictly earlier matches.
WITH matches AS (
  SELECT DISTINCT ON (tourney_id, match_num) *, (tourney_date, tourney_id, match_num) AS moment FROM tennis_matches
), sides AS (
  SELECT moment, tourney_id, match_num, winner_id AS player, loser_id AS opponent, 1 AS won,
         w_1stWon + w_2ndWon AS served, w_svpt AS points, l_bpFaced - l_bpSaved AS broken, l_bpFaced AS chances
  FROM matches
  UNION ALL
  SELECT moment, tourney_id, match_num, loser_id, winner_id, 0, l_1stWon + l_2ndWon, l_svpt, w_bpFaced - w_bpSaved, w_bpFaced
  FROM matches
), history AS (
  SELECT s.tourney_id, s.match_num, s.won,
         count(e.player) AS matches,
         count(*) FILTER (e.won = 1) AS wins,
         count(*) FILTER (e.won = 1 AND e.opponent = s.opponent) AS h2h_wins,
         sum(e.served) FILTER (e.points IS NOT NULL) AS served, sum(e.points) FILTER (e.served IS NOT NULL) AS points,
         sum(e.broken) AS broken, sum(e.chances) FILTER (e.broken IS NOT NULL) AS chances
  FROM sides s
  LEFT JOIN sides e ON e.player = s.player AND e.moment < s.moment AND e.player <> e.opponent
  GROUP BY ALL
), rated AS (
  SELECT *, CASE WHEN points > 0 THEN served / points ELSE 0.65 END AS serve_win_pct,
         CASE WHEN chances > 0 THEN broken / chances ELSE 0.4 END AS bp_conv
  FROM history
)
SELECT w.tourney_id, w.match_num,
       w.matches AS winner_matches, w.wins AS winner_wins, w.h2h_wins AS winner_h2h_wins,
       w.serve_win_pct AS winner_serve_win_pct, w.bp_conv AS winner_bp_conv,
       l.matches AS loser_matches, l.wins AS loser_wins, l.h2h_wins AS loser_h2h_wins,
       l.serve_win_pct AS loser_serve_win_pct, l.bp_conv AS loser_bp_conv
FROM rated w
JOIN rated l USING (tourney_id, match_num)
WHERE w.won = 1 AND l.won = 0
