-- One typed row per data line, with the reason why it is unusable, if it is.
-- uses: line_cells
WITH files(file_name, table_name, wanted) AS (VALUES
  ('district.csv', 'districts', ['A1', 'A2', 'A3']),
  ('account.csv', 'accounts', ['account_id', 'district_id', 'frequency', 'date']),
  ('client.csv', 'bank_clients', ['client_id', 'district_id', 'gender', 'age', 'age_levels']),
  ('loan.csv', 'loans', ['loan_id', 'account_id', 'date', 'amount', 'duration', 'payments', 'status']),
  ('disposition.csv', 'dispositions', ['disp_id', 'client_id', 'account_id', 'type']),
  ('card.csv', 'cards', ['card_id', 'disp_id', 'type', 'issued']),
  ('transaction.csv', 'trans_history', ['trans_id', 'account_id', 'date', 'type', 'operation', 'amount',
                                        'balance', 'k_symbol', 'bank', 'account'])
), named AS (
  SELECT d.* EXCLUDE (cells), table_name, wanted[1] AS key_header,
         CASE WHEN len(d.cells) = len(h.cells)
              THEN map(wanted, [d.cells[list_position(h.cells, w)] FOR w IN wanted]) END AS cell
  FROM line_cells d JOIN files USING (file_name)
  LEFT JOIN line_cells h ON h.delivery_id = d.delivery_id AND h.file_name = d.file_name AND h.line_no = 1
  WHERE d.line_no > 1
), texts AS (
  SELECT *, cell[key_header] AS id_row_id, coalesce(cell['A1'], cell['district_id']) AS id_district_id,
         cell['account_id'] AS id_account_id, cell['client_id'] AS id_client_id,
         cell['loan_id'] AS id_loan_id, cell['disp_id'] AS id_disp_id, cell['card_id'] AS id_card_id,
         cell['trans_id'] AS id_trans_id, cell['age'] AS int_age, cell['duration'] AS int_duration,
         cell['amount'] AS money_amount, cell['payments'] AS money_payments,
         cell['balance'] AS money_balance
  FROM named
), numbers AS (
  SELECT *, try_cast(regexp_extract(COLUMNS('^id_(.*)'), '^ *[+-]?\d+ *$') AS BIGINT) AS "\1",
         try_cast(regexp_extract(COLUMNS('^int_(.*)'), '^ *[+-]?\d+ *$') AS INT) AS "\1",
         try_cast(regexp_extract(COLUMNS('^money_(.*)'), '^[ 0-9.eE+-]+$') AS DECIMAL(18, 2)) AS "\1",
         list_count([*COLUMNS('^(id|int|money)_')]) AS numbers_given
  FROM texts
)
SELECT delivery_id, file_name, line_no, line, delivered_at, table_name,
       CASE WHEN cell IS NULL THEN 'malformed'
            WHEN numbers_given > list_count([row_id, district_id, account_id, client_id, loan_id, disp_id,
                                             card_id, trans_id, age, duration, amount, payments, balance])
              THEN 'bad_number'
            WHEN row_id IS NULL THEN 'missing_key' END AS reason,
       row_id, district_id, cell['A2'] AS district_name, cell['A3'] AS region_name, account_id,
       cell['frequency'] AS frequency, CASE WHEN table_name = 'accounts' THEN cell['date'] END AS dt,
       client_id, cell['gender'] AS gender, age, cell['age_levels'] AS age_levels, loan_id,
       CASE WHEN table_name <> 'accounts' THEN cell['date'] END AS date, amount, duration, payments,
       cell['status'] AS status, disp_id, cell['type'] AS type, card_id, cell['issued'] AS issued,
       trans_id, cell['operation'] AS operation, balance, cell['k_symbol'] AS k_symbol,
       cell['bank'] AS bank, cell['account'] AS account
FROM numbers
