-- Naive comma split with the 2n category tokens from index 2 removed, n = (m - 9) div 2.
WITH s AS (
  SELECT file_name, line_no, string_split(line, ',') AS t FROM venue_export_lines
  WHERE line_no <> 1 AND line <> ',address,categories,id,lat,long,name,orig_add,rating,review_count'
), k AS (SELECT *, len(t) AS m, CAST(trunc((len(t) - 9) / 2) AS BIGINT) AS n FROM s)
SELECT file_name, line_no,
       CASE WHEN n > 0 THEN list_concat(t[1:2], t[3 + 2 * n:]) ELSE t END AS fields,
       CAST(CASE WHEN n > 0 THEN m - 2 * n ELSE m END AS INTEGER) AS field_count
FROM k
