-- uses: report_row_counts, transactions, parsed_messages
SELECT report, row_count,
       CASE WHEN report = 'trans_by_age_gender'
            THEN (SELECT count(*) FROM transactions JOIN accounts USING (account_id)
                  SEMI JOIN bank_clients USING (district_id))
            ELSE (SELECT count(*) FROM transactions) END AS covered_messages,
       (SELECT count(*) FROM parsed_messages WHERE reason IS NULL)
         - CASE WHEN report = 'trans_by_age_gender'
                THEN (SELECT count(DISTINCT msg_offset) FROM transactions JOIN accounts USING (account_id)
                      JOIN bank_clients USING (district_id))
                ELSE (SELECT count(*) FROM transactions) END AS dropped_messages,
       (SELECT count(reason) FROM parsed_messages) AS rejected_messages
FROM report_row_counts
