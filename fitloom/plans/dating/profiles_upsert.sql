-- Each member's newest record.
WITH members AS (
    SELECT profile_id, gender, record_id FROM profiles
    WHERE profile_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY record_id DESC) = 1
)
SELECT * FROM members
