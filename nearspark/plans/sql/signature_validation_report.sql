WITH split_lines AS (
    SELECT batch_id, line_no, line,
           string_split(regexp_replace(line, '[() ]', '', 'g'), ',') AS f
    FROM sig_lines
), typed AS (
    SELECT batch_id, line_no, line,
           CASE WHEN regexp_full_match(coalesce(f[1], ''), '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS row_id,
           CASE WHEN regexp_full_match(coalesce(f[2], ''), '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS doc_id,
           CASE WHEN regexp_full_match(coalesce(f[3], ''), '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS signature,
           len(f) AS n_fields
    FROM split_lines
), flagged AS (
    SELECT *, (n_fields < 3 OR row_id IS NULL OR doc_id IS NULL OR signature IS NULL) AS is_bad
    FROM typed
), good AS (
    SELECT * FROM flagged WHERE NOT is_bad
), ranked AS (
    SELECT batch_id, row_number() OVER (PARTITION BY batch_id, row_id, doc_id, signature ORDER BY line_no) AS k
    FROM good
), repeated AS (
    SELECT batch_id, count(*) FILTER (WHERE k > 1) AS n_repeated FROM ranked GROUP BY batch_id
), conflicts AS (
    SELECT batch_id, count(*) FILTER (WHERE n_values > 1) AS n_conflicting
    FROM (SELECT batch_id, row_id, doc_id, count(DISTINCT signature) AS n_values FROM good GROUP BY ALL)
    GROUP BY batch_id
), rows_per_doc AS (
    SELECT batch_id, min(n) AS min_rows, max(n) AS max_rows
    FROM (SELECT batch_id, doc_id, count(DISTINCT row_id) AS n FROM good GROUP BY ALL)
    GROUP BY batch_id
), base AS (
    SELECT batch_id,
           count(*) AS n_lines,
           count(*) FILTER (WHERE is_bad) AS n_bad,
           min(line_no) FILTER (WHERE is_bad) AS first_bad_line,
           count(*) FILTER (WHERE NOT is_bad AND signature < 0) AS n_negative,
           count(DISTINCT doc_id) FILTER (WHERE NOT is_bad) AS n_docs
    FROM flagged
    GROUP BY batch_id
)
SELECT b.batch_id, n_lines, n_bad, first_bad_line, n_negative, n_docs,
       coalesce(n_repeated, 0) AS n_repeated, coalesce(n_conflicting, 0) AS n_conflicting,
       min_rows, max_rows
FROM base b
LEFT JOIN repeated USING (batch_id)
LEFT JOIN conflicts USING (batch_id)
LEFT JOIN rows_per_doc USING (batch_id)
