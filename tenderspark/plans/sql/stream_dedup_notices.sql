-- The identities that are passed on. Which sighting stands for each is open.
SELECT DISTINCT script_name, coalesce(trim(notice_no, $space), '') AS notice_no,
       coalesce(trim(link, $space), '') AS link
FROM listing_rows
