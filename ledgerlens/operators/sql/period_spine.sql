-- Every year with rows per ledger, with months 0 (whole year) to 12.
SELECT y.ledger_id, y.year, CAST(g.month AS INTEGER) AS month, y.is_latest
FROM year_totals y, generate_series(0, 12) AS g(month)
