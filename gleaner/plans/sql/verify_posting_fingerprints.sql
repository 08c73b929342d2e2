-- Jobs whose posting columns break a rule.
SELECT FingerPrint, problem FROM (
    SELECT FingerPrint,
           CASE WHEN Posting IS NULL AND PostingFingerPrint IS NOT NULL THEN 'hash_without_posting'
                WHEN Posting IS NOT NULL AND PostingFingerPrint IS NULL THEN 'posting_without_hash'
                WHEN Posting IS NOT NULL AND PostingFingerPrint <> sha256(Posting) THEN 'hash_mismatch'
           END AS problem
    FROM jobs) t
WHERE problem IS NOT NULL
