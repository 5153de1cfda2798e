SELECT "timestamp"::DATE AS "timestamp",
       area,
       count(*) AS row_count,
       count(power) AS power_count
FROM electricity
GROUP BY 1, 2
