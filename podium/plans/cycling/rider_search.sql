-- Rider-years whose delivered name contains 'vel', ignoring case.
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
SELECT race, Year, Rank, Rider, rider_clean, avg_speed, stages_won
FROM seasons WHERE regexp_matches(Rider, '(?i)vel')
