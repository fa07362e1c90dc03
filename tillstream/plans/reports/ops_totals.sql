-- uses: transactions
SELECT operation, sum(amount)::DOUBLE AS total FROM transactions GROUP BY ALL
