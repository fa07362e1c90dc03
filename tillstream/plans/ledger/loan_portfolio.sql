-- uses: calendar
SELECT region_name, year(day)::INT AS grant_year, count(*) AS loan_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS lent,
       count(*) FILTER (status IN ('A', 'B', 'C', 'D')) AS rated_count,
       count(*) FILTER (status IN ('B', 'D')) AS bad_count,
       coalesce(sum(amount) FILTER (status IN ('B', 'D')), 0)::DECIMAL(28, 2) AS bad_amount,
       bad_count / nullif(rated_count, 0) AS bad_rate
FROM loans LEFT JOIN calendar ON spelling = date
LEFT JOIN accounts USING (account_id) LEFT JOIN districts USING (district_id)
GROUP BY 1, 2
