-- The pending jobs as posting requests.
SELECT FingerPrint AS key, Url AS value FROM jobs WHERE Posting IS NULL
