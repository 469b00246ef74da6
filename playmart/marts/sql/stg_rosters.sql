-- Roster listings, with the birth date as a date.
-- uses: raw_rosters
SELECT * REPLACE (CAST(birth_date AS DATE) AS birth_date) FROM raw_rosters
