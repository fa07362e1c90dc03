-- uses: transfer_legs
SELECT *, (credited_on - sent_on)::INT AS delay_days
FROM (SELECT trans_id, account_id AS payer_id, other AS payee_id, amount, day AS sent_on,
             (SELECT min(c.day) FROM transfer_legs c
              WHERE c.type = 'credit' AND c.account_id = d.other AND c.other = d.account_id
                AND c.amount = d.amount AND c.day - d.day BETWEEN 0 AND 3) AS credited_on
      FROM (SELECT DISTINCT * FROM transfer_legs) d
      WHERE type = 'debit' AND day IS NOT NULL)
