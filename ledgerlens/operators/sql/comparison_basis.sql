SELECT ledger_id, year, month,
       CASE WHEN month > 0 THEN 'Last Month' WHEN is_latest THEN 'YTD' ELSE 'Last Year' END AS basis
FROM period_spine
