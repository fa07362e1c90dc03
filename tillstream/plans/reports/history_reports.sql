-- uses: bookings
SELECT report, transaction_month, transaction_year, age_levels, gender, operation, transaction_count, measure
FROM (SELECT 'monthly_trend' AS report, month(day)::INT AS transaction_month,
             count(trans_id) AS transaction_count, sum(amount)::DOUBLE AS measure
      FROM bookings GROUP BY 2
      UNION ALL BY NAME
      SELECT 'yearly_trend' AS report, year(day)::INT AS transaction_year,
             count(trans_id) AS transaction_count, sum(amount)::DOUBLE AS measure
      FROM bookings GROUP BY 2
      UNION ALL BY NAME
      SELECT 'trans_by_age_gender' AS report, age_levels, gender,
             sum(amount)::DOUBLE / nullif(count(amount), 0) AS measure
      FROM bookings JOIN accounts USING (account_id) JOIN bank_clients USING (district_id) GROUP BY 2, 3
      UNION ALL BY NAME
      SELECT 'ops_totals' AS report, nullif(nullif(operation, ''), 'NaN') AS operation,
             sum(amount)::DOUBLE AS measure
      FROM bookings GROUP BY 2)
