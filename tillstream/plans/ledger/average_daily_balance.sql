-- uses: closing_balances
SELECT account_id, date_trunc('month', every_day.day)::DATE AS month_start, count(*)::INT AS days_counted,
       avg(balance) AS average_balance, min(balance) AS lowest_balance
FROM (SELECT account_id, unnest(generate_series(min(day), last_day(max(day)), INTERVAL 1 DAY))::DATE AS day
      FROM closing_balances GROUP BY account_id) every_day
ASOF JOIN closing_balances USING (account_id, day)
GROUP BY 1, 2
