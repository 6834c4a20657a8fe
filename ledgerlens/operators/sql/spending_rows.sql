-- Spending rows with their positive value and spending group.
SELECT *, -amount AS value,
       CASE category WHEN 'PAYMENTS' THEN 'payments' WHEN 'EXPENSES' THEN 'general'
            ELSE 'utilities_insurance' END AS spend_group
FROM clean_ledger
WHERE category IN ('EXPENSES', 'PAYMENTS', 'UTILITIES', 'INSURANCE')
