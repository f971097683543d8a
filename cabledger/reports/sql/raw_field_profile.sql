-- uses: json_members
SELECT path,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(type), 'invalid') END AS json_type,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM (
    SELECT '$' AS path, CASE WHEN NOT has_infinity THEN type END AS type, broker_time
    FROM message_texts LEFT JOIN json_values USING (text)
    UNION ALL
    SELECT '$.' || key, type, broker_time FROM message_texts JOIN json_members USING (text) WHERE NOT has_infinity
)
GROUP BY ALL
