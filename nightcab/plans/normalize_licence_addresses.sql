-- Lookup addresses with white-space runs collapsed to one space and ends trimmed.
SELECT license_s_no,
       trim(regexp_replace(address, '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g')) AS address_clean
FROM licences
