-- uses: bookings
SELECT district_id, transaction_year,
       (row_number() OVER (district_year ORDER BY spent DESC, account_id))::INT AS position,
       account_id, spent, spent / sum(spent) OVER district_year AS share
FROM (SELECT district_id, year(day)::INT AS transaction_year, account_id, sum(amount)::DECIMAL(28, 2) AS spent
      FROM bookings JOIN accounts USING (account_id)
      WHERE type = 'debit' AND day IS NOT NULL AND amount > 0 AND district_id IS NOT NULL
      GROUP BY ALL)
WINDOW district_year AS (PARTITION BY district_id, transaction_year)
QUALIFY position <= 5
