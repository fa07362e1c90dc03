-- uses: bookings
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))::DATE AS month_start
  FROM bookings
), series AS (
  SELECT month_start, count(trans_id) AS transaction_count,
         coalesce(sum(amount), 0)::DECIMAL(28, 2) AS transaction_amount
  FROM months LEFT JOIN bookings ON date_trunc('month', day) = month_start GROUP BY 1
)
SELECT *,
       (sum(transaction_amount) OVER (PARTITION BY year(month_start) ORDER BY month_start))::DECIMAL(28, 2)
         AS year_to_date,
       transaction_amount / nullif(lag(transaction_amount, 1) OVER (ORDER BY month_start), 0) AS month_ratio,
       transaction_amount / nullif(lag(transaction_amount, 12) OVER (ORDER BY month_start), 0) AS year_ratio
FROM series
