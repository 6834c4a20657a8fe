SELECT ledger_id, year, income AS numerator, spending AS denominator,
       CASE WHEN spending <> 0 THEN income::DOUBLE / spending::DOUBLE END AS ratio,
       spending = 0 AS zero_denominator,
       spending = 0 OR (spending > 0 AND income >= spending) OR (spending < 0 AND income <= spending) AS favourable
FROM year_totals WHERE income_rows > 0 AND spending_rows > 0
