-- uses: json_values
-- The top-level members of every object; a repeated key's last value counts.
-- Numbers are taken from a copy of the text in which they are quoted, so that they stay as they were written.
SELECT text, has_infinity, member.key, member.type,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN quoted.value ELSE member.value END ->> '$' AS value
FROM json_values, json_each(text) AS member,
     json_each(regexp_replace(text, '"((?:[^"\\]|\\.)*)"|([-\dNI][\w.+-]*)', '"\1\2"', 'g')) AS quoted
WHERE json_values.type = 'OBJECT' AND quoted.id = member.id
QUALIFY row_number() OVER (PARTITION BY text, member.key ORDER BY member.id DESC) = 1
