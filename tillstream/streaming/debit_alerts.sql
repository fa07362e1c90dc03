-- uses: transactions
SELECT account_id, to_timestamp((floor(epoch(timestamp) / 300) - back) * 300) AS window_start,
       count(DISTINCT trans_id) AS debit_count, max(amount) AS largest_amount
FROM (SELECT *, unnest([0, 1]) AS back FROM transactions)
WHERE type = 'debit' AND account_id IS NOT NULL AND trans_id IS NOT NULL
GROUP BY 1, 2 HAVING debit_count >= 5
