SELECT * FROM refit
