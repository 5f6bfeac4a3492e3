-- Stage-win groups without a timed rider of the same cleaned name that edition.
WITH wins AS (SELECT race, Year, lower(regexp_replace(split_part(stage_winner, '(', 1), '^\s+|\s+$', '', 'g')) AS winner_clean, count(*) AS stages_won
  FROM stage_winners WHERE stage_winner IS NOT NULL GROUP BY ALL),
names AS (
  SELECT race, Year, lower(regexp_replace(Rider, '^\s+|\s+$', '', 'g')) AS winner_clean,
         bool_or(ResultType = 'time') AS has_timed, bool_or(ResultType <> 'time') AS has_untimed
  FROM rider_results GROUP BY ALL)
SELECT w.race, w.Year, w.winner_clean, w.stages_won, coalesce(n.has_untimed, false) AS has_untimed_row
FROM wins w LEFT JOIN names n USING (race, Year, winner_clean)
WHERE NOT coalesce(n.has_timed, false)
