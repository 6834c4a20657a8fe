-- Spending rows with the filled description and merchant key.
WITH f AS (
  SELECT *, CASE WHEN description IS NULL OR lower(trim(description, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'nan')
                 THEN account ELSE description END AS fd
  FROM spending_rows
)
SELECT *, fd AS filled_description,
       CASE WHEN fd IS NULL THEN NULL
            WHEN starts_with(upper(replace(fd, 'ß', 'SS')), 'AMAZO')
              OR starts_with(upper(replace(fd, 'ß', 'SS')), 'AMZN') THEN 'Amazon'
            ELSE substring(upper(replace(fd, 'ß', 'SS')), 1, 1)
                 || lower(substring(upper(replace(fd, 'ß', 'SS')), 2, 4)) END AS merchant_key
FROM f
