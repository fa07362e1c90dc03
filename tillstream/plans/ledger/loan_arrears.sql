-- uses: bookings, calendar
WITH instalments AS (
  SELECT loan_id, n::INT AS instalment_no, account_id, (day + to_months(n::INT))::DATE AS due_day,
         payments AS amount_due
  FROM (SELECT *, unnest(range(1, least(duration, 1200) + 1)) AS n
        FROM loans JOIN calendar ON spelling = date
        WHERE account_id IS NOT NULL AND duration > 0 AND payments > 0)
  WHERE due_day <= DATE '2001-12-31'
), owed AS (
  SELECT *, sum(amount_due) OVER (PARTITION BY account_id ORDER BY due_day, loan_id) AS due FROM instalments
), repaid AS (
  SELECT account_id, day, sum(amount) OVER (PARTITION BY account_id ORDER BY day) AS paid
  FROM (SELECT DISTINCT * FROM bookings)
  WHERE type = 'debit' AND k_symbol = 'loan' AND amount > 0 AND day <= DATE '2001-12-31'
)
SELECT loan_id, instalment_no, account_id, due_day, amount_due, min(day) FILTER (paid >= due) AS settled_on,
       least(amount_due, greatest(due - coalesce(max(paid), 0), 0))::DECIMAL(18, 2) AS unpaid
FROM owed LEFT JOIN repaid USING (account_id)
GROUP BY 1, 2, 3, 4, 5, due
