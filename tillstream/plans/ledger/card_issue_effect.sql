-- uses: bookings, calendar
WITH pairs AS (
  SELECT card_id, d.account_id, c.type AS card_type, issue.day AS issued_on, b.day >= issue.day AS later,
         CASE operation WHEN 'withdrawal' THEN amount END AS cash,
         CASE operation WHEN 'card_payment' THEN amount END AS card
  FROM cards c JOIN calendar issue ON spelling = issued JOIN dispositions d USING (disp_id)
  LEFT JOIN bookings b
    ON b.account_id = d.account_id AND b.type = 'debit' AND b.day - issue.day BETWEEN -90 AND 89
  WHERE d.account_id IS NOT NULL
)
SELECT card_id, account_id, card_type, issued_on,
       coalesce(sum(cash) FILTER (NOT later), 0)::DECIMAL(28, 2) AS cash_before,
       coalesce(sum(cash) FILTER (later), 0)::DECIMAL(28, 2) AS cash_after,
       coalesce(sum(card) FILTER (NOT later), 0)::DECIMAL(28, 2) AS card_before,
       coalesce(sum(card) FILTER (later), 0)::DECIMAL(28, 2) AS card_after
FROM pairs GROUP BY 1, 2, 3, 4
