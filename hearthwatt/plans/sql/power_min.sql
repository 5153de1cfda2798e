SELECT "timestamp"::DATE AS "timestamp",
       area,
       min(power) AS "min"
FROM electricity
GROUP BY 1, 2
