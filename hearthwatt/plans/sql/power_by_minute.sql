SELECT date_trunc('minute', "timestamp") AS "minute", avg(power) AS avg_power
FROM electricity
GROUP BY 1
