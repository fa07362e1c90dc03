SELECT district_id, district_name,
       coalesce(sum(amount) FILTER (operation = 'deposit'), 0)::DECIMAL(28, 2) AS deposit,
       coalesce(sum(amount) FILTER (operation = 'withdrawal'), 0)::DECIMAL(28, 2) AS withdrawal,
       coalesce(sum(amount) FILTER (operation = 'transfer_in'), 0)::DECIMAL(28, 2) AS transfer_in,
       coalesce(sum(amount) FILTER (operation = 'transfer_out'), 0)::DECIMAL(28, 2) AS transfer_out,
       coalesce(sum(amount) FILTER (operation = 'card_payment'), 0)::DECIMAL(28, 2) AS card_payment,
       coalesce(sum(amount) FILTER (operation IS NULL), 0)::DECIMAL(28, 2) AS no_operation,
       (coalesce(sum(amount), 0) - deposit - withdrawal - transfer_in - transfer_out - card_payment
        - no_operation)::DECIMAL(28, 2) AS other_operation,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
FROM districts LEFT JOIN accounts USING (district_id) LEFT JOIN trans_history USING (account_id)
GROUP BY 1, 2
