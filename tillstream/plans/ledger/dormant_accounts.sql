-- uses: bookings, calendar
SELECT account_id, district_id, last_day, (DATE '2001-12-31' - coalesce(last_day, day))::INT AS idle_days,
       last_balance
FROM accounts
LEFT JOIN calendar ON spelling = dt
LEFT JOIN (SELECT account_id, max(day) AS last_day,
                  last(balance ORDER BY day, trans_id NULLS FIRST, balance) FILTER (balance IS NOT NULL)
                    AS last_balance
           FROM bookings WHERE day <= DATE '2001-12-31' GROUP BY 1) USING (account_id)
WHERE idle_days IS NULL OR idle_days > 180
