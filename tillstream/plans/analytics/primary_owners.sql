-- Of each account's known owners, the one with the least client_id.
SELECT account_id, client_id, age_levels, gender
FROM dispositions JOIN bank_clients USING (client_id)
WHERE type = 'OWNER'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY client_id) = 1
