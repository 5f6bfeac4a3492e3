-- History features from strictly earlier editions, cold-start fills from years before 2021.
WITH wins AS (SELECT race, Year, lower(regexp_replace(split_part(stage_winner, '(', 1), '^\s+|\s+$', '', 'g')) AS winner_clean, count(*) AS stages_won
  FROM stage_winners WHERE stage_winner IS NOT NULL GROUP BY ALL),
seasons AS (SELECT r.race, r.Year, r.Rank, r.Rider, lower(regexp_replace(r.Rider, '^\s+|\s+$', '', 'g')) AS rider_clean,
         r.distance_km, r.TotalSeconds, r.GapSeconds,
         CASE WHEN r.TotalSeconds > 0 THEN r.distance_km / (r.TotalSeconds / 3600.0) END AS avg_speed,
         CAST(coalesce(w.stages_won, 0) AS BIGINT) AS stages_won
  FROM rider_results r
  LEFT JOIN wins w ON w.race = r.race AND w.Year = r.Year
                  AND w.winner_clean = lower(regexp_replace(r.Rider, '^\s+|\s+$', '', 'g'))
  WHERE r.ResultType = 'time'),
lagged AS (SELECT race, Year, Rank, rider_clean,
         CAST(row_number() OVER h - 1 AS INTEGER) AS prior_appearances,
         CAST(lag(Rank) OVER h AS DOUBLE) AS prev_rank,
         avg(Rank) OVER (h ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg_rank_last3,
         CAST(min(Rank) OVER (h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE) AS best_rank_prior,
         CAST(coalesce(sum(stages_won) OVER (h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS career_stage_wins_prior,
         avg(avg_speed) OVER (h ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg_speed_prior
  FROM seasons WINDOW h AS (PARTITION BY race, rider_clean ORDER BY Year, Rank)),
fills AS (SELECT quantile_cont(Rank, 0.5) AS m_rank, quantile_cont(avg_speed, 0.5) AS m_speed
  FROM seasons WHERE Year < 2021)
SELECT l.race, l.Year, l.Rank, l.rider_clean, l.prior_appearances,
         coalesce(l.prev_rank, f.m_rank) AS prev_rank,
         coalesce(l.avg_rank_last3, f.m_rank) AS avg_rank_last3,
         coalesce(l.best_rank_prior, f.m_rank) AS best_rank_prior,
         l.career_stage_wins_prior,
         coalesce(l.avg_speed_prior, f.m_speed) AS avg_speed_prior,
         CAST(CASE WHEN l.prior_appearances = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_rookie
  FROM lagged l, fills f
