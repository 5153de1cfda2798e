SELECT * FROM electricity
