-- uses: parsed_lines, faulty_dimension_lines
SELECT table_name, row_id, district_id, district_name, region_name, account_id, frequency, dt,
       client_id, gender, age, age_levels, loan_id, date, amount, duration, payments, status,
       disp_id, type, card_id, issued
FROM parsed_lines ANTI JOIN faulty_dimension_lines USING (delivery_id)
WHERE table_name <> 'trans_history'
