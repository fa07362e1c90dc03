-- uses: bookings
SELECT *, (sum(net) OVER (PARTITION BY bank_code ORDER BY month_start))::DECIMAL(28, 2) AS running_net
FROM (SELECT upper(trim(bank, ' ')) AS bank_code, date_trunc('month', day)::DATE AS month_start,
             count(*) AS transfer_count,
             coalesce(sum(amount) FILTER (type = 'credit'), 0)::DECIMAL(28, 2) AS received,
             coalesce(sum(amount) FILTER (type = 'debit'), 0)::DECIMAL(28, 2) AS sent,
             (received - sent)::DECIMAL(28, 2) AS net
      FROM (SELECT DISTINCT * FROM bookings)
      WHERE day IS NOT NULL AND amount IS NOT NULL AND type IN ('credit', 'debit')
        AND bank_code NOT IN ('', 'OWN')
      GROUP BY 1, 2)
