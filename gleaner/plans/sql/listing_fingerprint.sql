-- Each jobs row's fingerprint recomputed from its four fields.
SELECT FingerPrint, sha256(JobTitle || Company || Location || Url) AS computed FROM jobs
