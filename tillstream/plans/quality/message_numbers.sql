-- uses: transactions, message_fields
SELECT msg_offset, t.trans_id, t.account_id, t.amount, t.balance,
       (list_count([f.trans_id, f.account_id, f.amount, f.balance])
        - list_count([t.trans_id, t.account_id, t.amount, t.balance]))::INT AS unreadable_numbers
FROM transactions t JOIN message_fields f USING (msg_offset)
