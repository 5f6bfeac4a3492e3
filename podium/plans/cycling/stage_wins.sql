-- Stage wins per cleaned winner name and race edition.
SELECT race, Year, lower(regexp_replace(split_part(stage_winner, '(', 1), '^\s+|\s+$', '', 'g')) AS winner_clean, count(*) AS stages_won
  FROM stage_winners WHERE stage_winner IS NOT NULL GROUP BY ALL
