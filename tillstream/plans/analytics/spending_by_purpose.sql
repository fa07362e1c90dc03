-- uses: primary_owners
SELECT *, spent / sum(spent) OVER (PARTITION BY age_levels) AS share,
       (rank() OVER (PARTITION BY age_levels ORDER BY spent DESC))::INT AS spend_rank
FROM (SELECT age_levels, coalesce(nullif(lower(trim(k_symbol, ' ')), ''), 'unspecified') AS purpose,
             count(*) AS debit_count, sum(amount)::DECIMAL(28, 2) AS spent
      FROM trans_history JOIN primary_owners USING (account_id)
      WHERE type = 'debit' AND amount > 0
      GROUP BY ALL)
