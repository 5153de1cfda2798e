SELECT count(*) > 0 AS passed, count(*) AS row_count
FROM (SELECT DISTINCT date_trunc('minute', "timestamp") AS m FROM electricity)
FULL JOIN (SELECT DISTINCT date_trunc('minute', "TIMESTAMP") AS m FROM activity) USING (m)
