-- uses: transfer_legs, calendar
WITH RECURSIVE starts AS (
  SELECT account_id, day FROM loans JOIN calendar ON spelling = date
  WHERE status IN ('B', 'D') AND account_id IS NOT NULL
), reached(account_id, day) AS (
  FROM starts
  UNION
  SELECT other, t.day FROM reached JOIN transfer_legs t USING (account_id)
  WHERE type = 'debit' AND amount > 0 AND t.day >= reached.day
)
SELECT account_id, min(day) AS reached_on, account_id IN (SELECT account_id FROM starts) AS has_bad_loan
FROM reached GROUP BY account_id
