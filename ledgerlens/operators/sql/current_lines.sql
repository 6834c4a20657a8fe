-- Parsed lines of each file's current upload (valid and invalid).
SELECT * FROM parsed_lines
WHERE upload_id IN (
  SELECT upload_id FROM (
    SELECT upload_id, row_number() OVER (PARTITION BY ledger_id, file_name
                                         ORDER BY uploaded_at DESC, upload_id DESC) AS rn
    FROM ledger_uploads) WHERE rn = 1)
