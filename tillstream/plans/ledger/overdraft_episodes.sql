-- uses: closing_balances
SELECT red.account_id, min(red.day) AS start_day, black.day AS recovered_on,
       (black.day - min(red.day))::INT AS days_overdrawn, min(red.balance) AS lowest_balance
FROM (FROM closing_balances WHERE balance < 0) red
ASOF LEFT JOIN (FROM closing_balances WHERE balance >= 0) black
  ON red.account_id = black.account_id AND red.day < black.day
GROUP BY red.account_id, black.day
