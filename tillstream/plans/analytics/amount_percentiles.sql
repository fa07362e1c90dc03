-- uses: bookings
SELECT operation, transaction_year, n AS amount_count, sorted[1] AS min_amount,
       sorted[(25 * n + 99) // 100] AS p25, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(75 * n + 99) // 100] AS p75, sorted[(99 * n + 99) // 100] AS p99, sorted[n] AS max_amount
FROM (SELECT operation, year(day)::INT AS transaction_year, count(*) AS n, list(amount ORDER BY amount) AS sorted
      FROM bookings WHERE amount IS NOT NULL GROUP BY ALL)
