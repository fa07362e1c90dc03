-- uses: bookings
SELECT account_id, bank, account, amount, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT month_no)::INT AS month_count, count(*) AS payment_count
FROM (SELECT *, year(day) * 12 + month(day) AS month_no,
             month_no - dense_rank() OVER (PARTITION BY account_id, bank, account, amount ORDER BY month_no) AS run
      FROM (SELECT DISTINCT * FROM bookings)
      WHERE type = 'debit' AND amount > 0 AND COLUMNS(['account_id', 'day', 'bank', 'account']) IS NOT NULL)
GROUP BY account_id, bank, account, amount, run
HAVING month_count >= 3
