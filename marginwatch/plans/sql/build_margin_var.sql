SELECT * FROM margin_var
