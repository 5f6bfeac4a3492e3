-- Same-year rating from final rank and stage wins within each edition.
WITH wins AS (SELECT race, Year, lower(regexp_replace(split_part(stage_winner, '(', 1), '^\s+|\s+$', '', 'g')) AS winner_clean, count(*) AS stages_won
  FROM stage_winners WHERE stage_winner IS NOT NULL GROUP BY ALL),
seasons AS (SELECT r.race, r.Year, r.Rank, r.Rider, lower(regexp_replace(r.Rider, '^\s+|\s+$', '', 'g')) AS rider_clean,
         r.distance_km, r.TotalSeconds, r.GapSeconds,
         CASE WHEN r.TotalSeconds > 0 THEN r.distance_km / (r.TotalSeconds / 3600.0) END AS avg_speed,
         CAST(coalesce(w.stages_won, 0) AS BIGINT) AS stages_won
  FROM rider_results r
  LEFT JOIN wins w ON w.race = r.race AND w.Year = r.Year
                  AND w.winner_clean = lower(regexp_replace(r.Rider, '^\s+|\s+$', '', 'g'))
  WHERE r.ResultType = 'time')
SELECT race, Year, Rank, rider_clean, stages_won, rank_score, wins_score, rating
FROM (SELECT *, CASE WHEN rank_score IS NOT NULL THEN round_even(0.7 * rank_score + 0.3 * wins_score, 2) END AS rating
  FROM (SELECT *,
          CASE WHEN max(Rank) OVER e <> min(Rank) OVER e
               THEN 100.0 * (1 - (Rank - min(Rank) OVER e) / (max(Rank) OVER e - min(Rank) OVER e)) END AS rank_score,
          CASE WHEN max(stages_won) OVER e > 0 THEN 100.0 * stages_won / max(stages_won) OVER e ELSE 0.0 END AS wins_score
        FROM seasons WINDOW e AS (PARTITION BY race, Year)))
