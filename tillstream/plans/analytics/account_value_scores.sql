-- uses: bookings
SELECT *, ((rank() OVER (ORDER BY last_day) - 1) * 5 // count(*) OVER () + 1)::INT AS recency_score,
       ((rank() OVER (ORDER BY booking_count) - 1) * 5 // count(*) OVER () + 1)::INT AS frequency_score,
       ((rank() OVER (ORDER BY turnover) - 1) * 5 // count(*) OVER () + 1)::INT AS turnover_score
FROM (SELECT account_id, max(day) AS last_day, count(*) AS booking_count, sum(amount)::DECIMAL(28, 2) AS turnover
      FROM bookings WHERE account_id IS NOT NULL AND day IS NOT NULL AND amount > 0 GROUP BY ALL)
