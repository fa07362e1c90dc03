WITH RECURSIVE links AS (
  SELECT DISTINCT client_id, account_id FROM dispositions SEMI JOIN bank_clients USING (client_id)
  WHERE account_id IS NOT NULL
), reach(client_id, other_id) AS (
  SELECT client_id, client_id FROM bank_clients
  UNION
  SELECT reach.client_id, b.client_id
  FROM reach JOIN links a ON a.client_id = reach.other_id JOIN links b ON b.account_id = a.account_id
)
SELECT reach.client_id, min(other_id) AS household_id, count(DISTINCT other_id) AS client_count,
       count(DISTINCT account_id) AS account_count
FROM reach LEFT JOIN links ON links.client_id = other_id
GROUP BY 1
