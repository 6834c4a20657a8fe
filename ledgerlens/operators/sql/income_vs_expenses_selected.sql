WITH r AS (
  SELECT ledger_id, year(txn_date) AS y, month(txn_date) AS m,
         CASE WHEN category = 'INCOME' AND account IN ('Salary', 'Bonus') THEN amount END AS inc,
         CASE WHEN category IN ('EXPENSES','PAYMENTS','UTILITIES','INSURANCE')
               AND account IN ('Mortgage', 'Electric', 'Auto', 'Groceries', 'Dining') THEN -amount END AS spd
  FROM clean_ledger WHERE year(txn_date) IN (2021, 2023, 2024)
), s AS (
  SELECT ledger_id, make_date(y, m, 1) AS period_start,
         CAST(coalesce(sum(inc), 0) AS DECIMAL(28,2)) AS income, CAST(coalesce(sum(spd), 0) AS DECIMAL(28,2)) AS spending
  FROM r WHERE inc IS NOT NULL OR spd IS NOT NULL GROUP BY ALL
), i AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY period_start) - 1 AS INTEGER) AS period_index FROM s
), f AS (
  SELECT *,
    avg(income::DOUBLE) OVER w AS income_avg, avg(spending::DOUBLE) OVER w AS spending_avg,
    CASE WHEN count(*) OVER w > 1 THEN regr_slope(income::DOUBLE, period_index::DOUBLE) OVER w END AS income_slope,
    CASE WHEN count(*) OVER w > 1 THEN regr_intercept(income::DOUBLE, period_index::DOUBLE) OVER w END AS income_intercept,
    CASE WHEN count(*) OVER w > 1 THEN regr_slope(spending::DOUBLE, period_index::DOUBLE) OVER w END AS spending_slope,
    CASE WHEN count(*) OVER w > 1 THEN regr_intercept(spending::DOUBLE, period_index::DOUBLE) OVER w END AS spending_intercept
  FROM i WINDOW w AS (PARTITION BY ledger_id)
)
SELECT ledger_id, period_start, period_index, income, spending, income_avg, spending_avg,
       income_slope, income_intercept, income_intercept + income_slope * period_index AS income_trend,
       spending_slope, spending_intercept, spending_intercept + spending_slope * period_index AS spending_trend
FROM f
