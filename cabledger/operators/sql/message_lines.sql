-- uses: message_texts
SELECT replace(replace(text, chr(13), ' '), chr(10), ' ') AS line
FROM message_texts
WHERE text <> ''
