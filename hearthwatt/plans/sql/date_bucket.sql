SELECT "timestamp"::DATE AS "timestamp", area, power FROM electricity
