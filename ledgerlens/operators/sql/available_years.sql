SELECT ledger_id, year,
       year = min(year) OVER (PARTITION BY ledger_id) AS is_first,
       year = max(year) OVER (PARTITION BY ledger_id) AS is_latest
FROM (SELECT DISTINCT ledger_id, year FROM monthly_summary)
