-- Candidate usernames from sign-ups and profile edits, checked against buyer names ignoring case.
WITH c AS (
    SELECT DISTINCT username FROM account_requests
    WHERE action IN ('signup', 'update_profile') AND username IS NOT NULL
)
SELECT c.username, EXISTS (SELECT 1 FROM buyers b WHERE lower(b.username) = lower(c.username)) AS taken FROM c
