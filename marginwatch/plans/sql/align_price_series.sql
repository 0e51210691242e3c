SELECT * FROM aligned
