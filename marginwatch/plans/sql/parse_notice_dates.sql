SELECT effective_date, eff_date, eff_date IS NOT NULL AS valid FROM date_texts
