SELECT * FROM contract_fits
