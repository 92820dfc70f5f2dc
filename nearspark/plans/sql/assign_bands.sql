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
), cells AS (
    SELECT batch_id, line_no, row_id, doc_id, signature
    FROM flagged
    WHERE NOT is_bad
      AND batch_id NOT IN (SELECT batch_id FROM flagged WHERE is_bad)
), banded AS (
    SELECT *, (row_id - 1) // 5 + 1 AS band FROM cells
)
SELECT batch_id, line_no, row_id, doc_id, signature, band FROM banded
