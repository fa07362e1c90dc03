-- uses: transactions, bookings
WITH booked AS (SELECT trans_id, count(*) AS n FROM bookings GROUP BY ALL),
sent AS (
  SELECT trans_id, count(*) AS n,
         bool_and(EXISTS (SELECT 1 FROM bookings b
                          WHERE b.trans_id = t.trans_id AND b.account_id IS NOT DISTINCT FROM t.account_id
                            AND b.day IS NOT DISTINCT FROM t.transaction_date
                            AND b.amount IS NOT DISTINCT FROM t.amount)) AS all_equal
  FROM transactions t GROUP BY trans_id
)
SELECT trans_id, coalesce(booked.n, 0) AS history_rows, coalesce(sent.n, 0) AS message_count,
       CASE WHEN sent.n IS NULL THEN 'unpublished' WHEN booked.n IS NULL THEN 'unknown'
            WHEN all_equal THEN 'matched' ELSE 'differs' END AS status
FROM booked FULL JOIN sent USING (trans_id)
WHERE trans_id IS NOT NULL
