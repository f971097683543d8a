-- uses: object_lines
SELECT CAST(written_at AS DATE) AS archive_date,
       count(DISTINCT object_name) AS objects,
       count(text) AS lines,
       count(DISTINCT text) AS distinct_lines,
       CAST(coalesce(sum(strlen(text)), 0) AS BIGINT) AS line_bytes
FROM archive_objects LEFT JOIN object_lines USING (object_name, written_at)
GROUP BY archive_date
