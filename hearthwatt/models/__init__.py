"""ML models. Features, training and scoring run on Spark; only coefficients are collected."""
