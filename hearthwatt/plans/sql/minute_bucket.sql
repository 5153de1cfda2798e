SELECT date_trunc('minute', "timestamp") AS "minute", power AS "value" FROM electricity
