WITH by_district AS (
  SELECT district_id, count(amount) AS n, avg(amount) AS mean
  FROM trans_history JOIN accounts USING (account_id) GROUP BY ALL
), own AS (
  SELECT client_id, count(amount) AS n, avg(amount) AS mean
  FROM trans_history
  JOIN (SELECT DISTINCT account_id, client_id FROM dispositions WHERE type = 'OWNER') USING (account_id)
  GROUP BY ALL
)
SELECT client_id, district_id, coalesce(d.n, 0) AS district_count, d.mean AS district_mean,
       coalesce(own.n, 0) AS own_count, own.mean AS own_mean, own.mean / nullif(d.mean, 0) AS ratio
FROM bank_clients LEFT JOIN by_district d USING (district_id) LEFT JOIN own USING (client_id)
