WITH sets AS (
    SELECT DISTINCT doc_id, shingle_id FROM shingle_cells
), sizes AS (
    SELECT doc_id, count(*) AS n FROM sets GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n_common
    FROM sets a JOIN sets b ON a.shingle_id = b.shingle_id AND a.doc_id < b.doc_id
    GROUP BY ALL
), scored AS (
    SELECT doc_a, doc_b, n_common::DOUBLE / (sa.n + sb.n - n_common) AS jaccard
    FROM common JOIN sizes sa ON sa.doc_id = doc_a JOIN sizes sb ON sb.doc_id = doc_b
)
SELECT doc_a, doc_b, floor(jaccard * 100 + 0.5) / 100 AS similarity FROM scored WHERE jaccard > 0.5
