-- Licences in force on 2015-12-31 per county and type, each serial once.
WITH d AS (
  SELECT DISTINCT license_s_no, county_name, license_type_name,
    CASE WHEN regexp_full_match(license_eff_date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(license_eff_date, '%m/%d/%Y') AS DATE) END AS eff,
    CASE WHEN regexp_full_match(license_exp_date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(license_exp_date, '%m/%d/%Y') AS DATE) END AS exp
  FROM licences
)
SELECT county_name, license_type_name, CAST(count(*) AS BIGINT) AS active
FROM d WHERE eff <= DATE '2015-12-31' AND DATE '2015-12-31' <= exp GROUP BY 1, 2
