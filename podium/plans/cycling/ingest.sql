-- Valid rider rows with cleaned names and average speed.
SELECT race, Year, Rank, Rider, ResultType, distance_km, TotalSeconds, GapSeconds, Team,
       lower(regexp_replace(Rider, '^\s+|\s+$', '', 'g')) AS rider_clean, CASE WHEN TotalSeconds > 0 THEN distance_km / (TotalSeconds / 3600.0) END AS avg_speed
FROM rider_results
WHERE NOT coalesce(Rank < 1, false) AND NOT coalesce(distance_km <= 0, false)
  AND NOT coalesce(TotalSeconds < 0, false) AND NOT coalesce(GapSeconds < 0, false)
