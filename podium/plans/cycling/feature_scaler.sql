-- Robust scaling parameters (median, quartiles, IQR or 1) of the same-year features.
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
rated AS (SELECT *, CASE WHEN rank_score IS NOT NULL THEN round_even(0.7 * rank_score + 0.3 * wins_score, 2) END AS rating
  FROM (SELECT *,
          CASE WHEN max(Rank) OVER e <> min(Rank) OVER e
               THEN 100.0 * (1 - (Rank - min(Rank) OVER e) / (max(Rank) OVER e - min(Rank) OVER e)) END AS rank_score,
          CASE WHEN max(stages_won) OVER e > 0 THEN 100.0 * stages_won / max(stages_won) OVER e ELSE 0.0 END AS wins_score
        FROM seasons WINDOW e AS (PARTITION BY race, Year))),
feats AS (SELECT race, Year, Rank, rider_clean,
         coalesce(TotalSeconds, (SELECT quantile_cont(TotalSeconds, 0.5) FROM rated)) AS total_seconds,
         coalesce(GapSeconds, 0.0) AS gap_seconds,
         coalesce(avg_speed, (SELECT quantile_cont(avg_speed, 0.5) FROM rated)) AS avg_speed,
         CAST(stages_won AS DOUBLE) AS stages_won,
         coalesce(rating, (SELECT quantile_cont(rating, 0.5) FROM rated)) AS rating
  FROM rated)
SELECT feature, center, q1, q3, CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS scale
FROM (SELECT 'total_seconds' AS feature, quantile_cont(total_seconds, 0.5) AS center, quantile_cont(total_seconds, 0.25) AS q1, quantile_cont(total_seconds, 0.75) AS q3 FROM feats
UNION ALL
SELECT 'gap_seconds' AS feature, quantile_cont(gap_seconds, 0.5) AS center, quantile_cont(gap_seconds, 0.25) AS q1, quantile_cont(gap_seconds, 0.75) AS q3 FROM feats
UNION ALL
SELECT 'avg_speed' AS feature, quantile_cont(avg_speed, 0.5) AS center, quantile_cont(avg_speed, 0.25) AS q1, quantile_cont(avg_speed, 0.75) AS q3 FROM feats
UNION ALL
SELECT 'stages_won' AS feature, quantile_cont(stages_won, 0.5) AS center, quantile_cont(stages_won, 0.25) AS q1, quantile_cont(stages_won, 0.75) AS q3 FROM feats
UNION ALL
SELECT 'rating' AS feature, quantile_cont(rating, 0.5) AS center, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.75) AS q3 FROM feats)
