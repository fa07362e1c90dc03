-- uses: bookings, calendar
WITH cohorts AS (
  SELECT account_id, date_trunc('month', day)::DATE AS cohort_month,
         count(*) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM accounts JOIN calendar ON spelling = dt
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since,
       count(DISTINCT account_id) AS active_accounts, cohort_size,
       active_accounts / cohort_size AS active_share
FROM cohorts JOIN bookings USING (account_id)
WHERE day >= cohort_month
GROUP BY 1, 2, 4
