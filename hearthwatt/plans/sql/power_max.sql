SELECT "timestamp"::DATE AS "timestamp",
       area,
       coalesce(max(power) FILTER (NOT isnan(power)), max(power)) AS "max"
FROM electricity
GROUP BY 1, 2
