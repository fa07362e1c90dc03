-- uses: bookings
SELECT *, (balance - expected_balance)::DECIMAL(28, 2) AS gap
FROM (SELECT *, (lag(balance::DECIMAL(28, 2)) OVER in_order
                 + CASE type WHEN 'credit' THEN amount ELSE -amount END)::DECIMAL(28, 2) AS expected_balance
      FROM (SELECT DISTINCT account_id, day AS transaction_date, trans_id, type, amount, balance FROM bookings)
      WHERE COLUMNS(*) IS NOT NULL AND type IN ('credit', 'debit')
      WINDOW in_order AS (PARTITION BY account_id ORDER BY transaction_date, trans_id, balance, amount, type))
WHERE balance <> expected_balance
