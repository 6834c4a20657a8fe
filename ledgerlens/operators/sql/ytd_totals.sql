SELECT ledger_id, 'income' AS measure, year, income AS total, income_last AS last_month,
       CAST(CASE WHEN is_latest THEN income_last ELSE 12 END AS INTEGER) AS divisor,
       income::DOUBLE / CASE WHEN is_latest THEN income_last ELSE 12 END AS monthly_average
FROM year_totals WHERE income_rows > 0
UNION ALL
SELECT ledger_id, 'spending', year, spending, spending_last,
       CAST(CASE WHEN is_latest THEN spending_last ELSE 12 END AS INTEGER),
       spending::DOUBLE / CASE WHEN is_latest THEN spending_last ELSE 12 END
FROM year_totals WHERE spending_rows > 0
