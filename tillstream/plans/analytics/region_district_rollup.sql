-- uses: bookings
SELECT CASE grouping(transaction_year, region_name, district_id)
         WHEN 0 THEN 'district' WHEN 1 THEN 'region' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       transaction_year, region_name, district_id, count(trans_id) AS transaction_count,
       count(DISTINCT account_id) AS account_count, sum(amount)::DECIMAL(28, 2) AS transaction_amount
FROM (SELECT *, year(day)::INT AS transaction_year
      FROM bookings LEFT JOIN accounts USING (account_id) LEFT JOIN districts USING (district_id))
GROUP BY ROLLUP (transaction_year, region_name, district_id)
HAVING count(*) > 0
