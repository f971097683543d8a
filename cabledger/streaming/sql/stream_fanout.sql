-- uses: message_lines, clean_messages
SELECT status, count(*) FILTER (in_archive) AS archived, count(*) FILTER (NOT in_archive) AS stored
FROM (
    SELECT status, true AS in_archive FROM message_lines LEFT JOIN parsed_texts ON line = text
    UNION ALL
    SELECT status, false FROM clean_messages
)
GROUP BY status
