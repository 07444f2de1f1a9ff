-- Licences at positions 0 to 2998 in serial-number order.
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY license_s_no) - 1 AS BIGINT) AS position, * FROM licences)
SELECT * FROM r WHERE position >= 0 AND position < 2999
