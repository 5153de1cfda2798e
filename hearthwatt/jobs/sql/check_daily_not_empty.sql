SELECT count(*) > 0 AS passed, count(*) AS row_count
FROM (SELECT DISTINCT "timestamp"::DATE, area FROM electricity)
