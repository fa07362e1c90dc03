-- uses: bookings
SELECT account_id, day AS transaction_date, operation, amount, bank, account,
       count(DISTINCT trans_id) AS booking_count, min(trans_id) AS first_trans_id,
       max(trans_id) AS last_trans_id, (amount * (booking_count - 1))::DECIMAL(28, 2) AS excess_amount
FROM bookings
WHERE type = 'debit' AND amount > 0 AND account_id IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
HAVING booking_count > 1
