-- uses: transactions
WITH in_cents AS (SELECT *, (amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents FROM transactions),
exact AS (
  SELECT 'monthly_trend' AS report, transaction_month, count(trans_id) AS ids, sum(cents) // 100 AS whole
  FROM in_cents GROUP BY 2
  UNION ALL BY NAME
  SELECT 'yearly_trend' AS report, transaction_year, count(trans_id) AS ids, sum(cents) // 100 AS whole
  FROM in_cents GROUP BY 2
  UNION ALL BY NAME
  SELECT 'trans_by_age_gender' AS report, age_levels, gender,
         sum(cents) // nullif(100 * count(cents), 0) AS whole
  FROM in_cents JOIN accounts USING (account_id) JOIN bank_clients USING (district_id) GROUP BY 2, 3
)
SELECT report, transaction_month, transaction_year, age_levels, gender,
       try_cast(ids AS INT) AS transaction_count, try_cast(whole AS INT) AS measure,
       transaction_count IS DISTINCT FROM ids OR measure IS DISTINCT FROM whole AS overflowed
FROM exact
