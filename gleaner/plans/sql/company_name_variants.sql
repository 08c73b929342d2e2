-- Company names that differ only by surrounding white space or letter case.
WITH per_raw AS (SELECT Company, count(*) AS n FROM jobs GROUP BY Company)
SELECT lower(regexp_replace(Company, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS norm,
       count(*) AS variants, sum(n) AS listings
FROM per_raw
GROUP BY 1
HAVING count(*) > 1
