-- Each stored posting's hash recomputed.
SELECT FingerPrint, PostingFingerPrint, sha256(Posting) AS computed FROM jobs
WHERE Posting IS NOT NULL
