-- uses: bookings
SELECT trans_id, account_id, day AS transaction_date, amount, count(*) OVER baseline AS baseline_count,
       avg(amount) OVER baseline AS baseline_mean
FROM (SELECT DISTINCT * FROM bookings)
WHERE type = 'debit' AND amount > 0 AND account_id IS NOT NULL AND day IS NOT NULL
WINDOW baseline AS (PARTITION BY account_id ORDER BY day
                    RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_count >= 5 AND amount::DECIMAL(38, 2) * baseline_count > 5 * sum(amount) OVER baseline
