SELECT * FROM refit_training
