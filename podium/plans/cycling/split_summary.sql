-- Rows, riders and year range of the train (< 2021) and test years.
WITH timed AS (
  SELECT *, lower(regexp_replace(Rider, '^\s+|\s+$', '', 'g')) AS rider_clean, CASE WHEN Year < 2021 THEN 'train' ELSE 'test' END AS split
  FROM rider_results WHERE ResultType = 'time'),
agg AS (
  SELECT split, count(*) AS rows, count(DISTINCT (race, rider_clean)) AS riders,
         min(Year) AS first_year, max(Year) AS last_year
  FROM timed GROUP BY split)
SELECT s.split, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows, CAST(coalesce(a.riders, 0) AS BIGINT) AS riders,
       CAST(a.first_year AS INTEGER) AS first_year, CAST(a.last_year AS INTEGER) AS last_year
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN agg a USING (split)
