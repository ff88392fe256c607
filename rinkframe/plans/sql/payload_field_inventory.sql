WITH docs AS (
    SELECT row_number() OVER () AS doc_id, raw_json
    FROM (SELECT raw_json FROM pbp_raw UNION ALL SELECT raw_json FROM pbp_landing)
    WHERE json_valid(raw_json)
),
nodes AS (
    SELECT d.doc_id,
           regexp_replace(regexp_replace(t.fullkey, '\[[0-9]+\]', '[]', 'g'), '^\$\.?', '') AS path,
           CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                       WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'decimal'
                       ELSE 'integer' END AS kind
    FROM docs AS d, json_tree(d.raw_json) AS t
    WHERE t.fullkey <> '$'
)
SELECT path, list_sort(list_distinct(list(kind))) AS value_kinds, count(DISTINCT doc_id)::BIGINT AS documents
FROM nodes
GROUP BY path
