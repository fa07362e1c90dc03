-- Each account's balance at the end of each booking day.
-- uses: bookings
SELECT account_id, day, last(balance ORDER BY trans_id NULLS FIRST, balance) AS balance
FROM bookings WHERE account_id IS NOT NULL AND day IS NOT NULL AND balance IS NOT NULL
GROUP BY 1, 2
