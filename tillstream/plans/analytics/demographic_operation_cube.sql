-- uses: primary_owners
SELECT grouping(age_levels, gender, operation)::INT AS rolled_up, age_levels, gender, operation,
       count(*) AS amount_count, sum(amount)::DECIMAL(28, 2) AS total, avg(amount) AS mean_amount,
       count(DISTINCT client_id) AS owner_count
FROM trans_history JOIN primary_owners USING (account_id)
WHERE amount IS NOT NULL
GROUP BY CUBE (age_levels, gender, operation)
HAVING count(*) > 0
