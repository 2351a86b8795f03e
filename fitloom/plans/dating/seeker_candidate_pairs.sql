-- Each request with every member of the wanted gender.
WITH members AS (
    SELECT profile_id, gender, record_id FROM profiles
    WHERE profile_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY record_id DESC) = 1
)
SELECT request_id, user_id, profile_id
FROM seekers JOIN members ON gender = wanted_gender
WHERE user_id IS NOT NULL
