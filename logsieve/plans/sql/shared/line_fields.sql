-- uses: raw_lines
-- The keys at the top level of each object and in its context. The last of a repeated key counts.
WITH top AS (
    SELECT origin, shard_id, offset_no, 'top' AS holder, field.key, field.value, field.type
    FROM raw_lines, json_each(CASE WHEN is_object THEN readable END) AS field
    QUALIFY row_number() OVER (PARTITION BY origin, shard_id, offset_no, field.key ORDER BY field.id DESC) = 1
)
SELECT * FROM top
UNION ALL
SELECT origin, shard_id, offset_no, 'context', field.key, field.value, field.type
FROM (SELECT * FROM top WHERE key = 'context' AND type = 'OBJECT') AS context, json_each(context.value) AS field
QUALIFY row_number() OVER (PARTITION BY origin, shard_id, offset_no, field.key ORDER BY field.id DESC) = 1
