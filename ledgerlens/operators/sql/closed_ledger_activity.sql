-- Transactions later than any closing date of their ledger, on record or in a notice.
SELECT c.upload_id, c.line_no, c.ledger_id, c.txn_date,
       least((SELECT min(closed_on) FROM households h WHERE h.ledger_id = c.ledger_id),
             (SELECT min(closed_on) FROM closing_notices n WHERE n.ledger_id = c.ledger_id)) AS closed_on,
       EXISTS (SELECT 1 FROM households h WHERE h.ledger_id = c.ledger_id AND c.txn_date > h.closed_on) AS after_household_close,
       c.category, c.account, c.amount
FROM clean_ledger c
WHERE EXISTS (SELECT 1 FROM households h WHERE h.ledger_id = c.ledger_id AND c.txn_date > h.closed_on)
   OR EXISTS (SELECT 1 FROM closing_notices n WHERE n.ledger_id = c.ledger_id AND c.txn_date > n.closed_on)
