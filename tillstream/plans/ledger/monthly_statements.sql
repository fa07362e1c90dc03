-- uses: bookings
WITH booked AS (
  SELECT DISTINCT *, date_trunc('month', day)::DATE AS month_start
  FROM bookings WHERE account_id IS NOT NULL AND day IS NOT NULL
), months AS (
  SELECT account_id, unnest(generate_series(min(month_start), max(day), INTERVAL 1 MONTH))::DATE AS month_start
  FROM booked GROUP BY account_id
), totals AS (
  SELECT account_id, month_start, count(day) AS booking_count,
         coalesce(sum(amount) FILTER (type = 'credit'), 0)::DECIMAL(28, 2) AS credits,
         coalesce(sum(amount) FILTER (type = 'debit'), 0)::DECIMAL(28, 2) AS debits,
         last(balance ORDER BY day, trans_id NULLS FIRST, balance) FILTER (balance IS NOT NULL) AS balance
  FROM months LEFT JOIN booked USING (account_id, month_start) GROUP BY 1, 2
)
SELECT * EXCLUDE (balance), lag(balance IGNORE NULLS) OVER in_order AS opening_balance,
       last_value(balance IGNORE NULLS) OVER in_order AS closing_balance
FROM totals WINDOW in_order AS (PARTITION BY account_id ORDER BY month_start)
