SELECT "timestamp"::DATE AS "timestamp",
       area,
       avg(power) AS "mean"
FROM electricity
GROUP BY 1, 2
