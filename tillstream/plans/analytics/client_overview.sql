-- uses: bookings
WITH links AS (SELECT DISTINCT client_id, account_id FROM dispositions WHERE account_id IS NOT NULL),
held AS (SELECT client_id, count(*) AS n FROM links GROUP BY ALL),
carded AS (SELECT client_id, count(*) AS n FROM dispositions JOIN cards USING (disp_id) GROUP BY ALL),
lent AS (SELECT client_id, count(*) AS n, sum(amount) AS amount FROM links JOIN loans USING (account_id)
         GROUP BY ALL),
used AS (SELECT client_id, count(trans_id) AS n, sum(amount) AS amount, max(day) AS last_day
         FROM links JOIN bookings USING (account_id) GROUP BY ALL)
SELECT client_id, district_name, region_name, coalesce(held.n, 0) AS account_count,
       coalesce(carded.n, 0) AS card_count, coalesce(lent.n, 0) AS loan_count,
       coalesce(lent.amount, 0)::DECIMAL(28, 2) AS loan_amount, coalesce(used.n, 0) AS transaction_count,
       coalesce(used.amount, 0)::DECIMAL(28, 2) AS transaction_amount, last_day
FROM bank_clients LEFT JOIN districts USING (district_id)
LEFT JOIN held USING (client_id) LEFT JOIN carded USING (client_id)
LEFT JOIN lent USING (client_id) LEFT JOIN used USING (client_id)
