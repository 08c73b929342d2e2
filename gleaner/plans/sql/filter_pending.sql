-- Jobs still waiting for their posting.
SELECT * FROM jobs WHERE Posting IS NULL
