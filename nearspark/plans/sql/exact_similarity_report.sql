WITH sets AS (
    SELECT DISTINCT doc_id, shingle_id FROM shingle_cells WHERE doc_id BETWEEN 0 AND 228
), sizes AS (
    SELECT doc_id, count(*) AS n FROM sets GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n_common
    FROM sets a JOIN sets b ON a.shingle_id = b.shingle_id AND a.doc_id < b.doc_id
    GROUP BY ALL
), scored AS (
    SELECT doc_a, doc_b, n_common::DOUBLE / (sa.n + sb.n - n_common) AS jaccard
    FROM common JOIN sizes sa ON sa.doc_id = doc_a JOIN sizes sb ON sb.doc_id = doc_b
), grid AS (
    SELECT a.range AS doc_a, b.range AS doc_b FROM range(229) a CROSS JOIN range(229) b
), cells AS (
    SELECT g.doc_a, g.doc_b,
           CASE WHEN g.doc_a = g.doc_b THEN 1.0
                WHEN g.doc_a < g.doc_b THEN coalesce(floor(s.jaccard * 100 + 0.5) / 100, 0.0)
                ELSE 0.0 END::DOUBLE AS similarity
    FROM grid g LEFT JOIN scored s ON s.doc_a = g.doc_a AND s.doc_b = g.doc_b
)
SELECT doc_a, doc_b, floor(jaccard * 100 + 0.5) / 100 AS similarity FROM scored WHERE jaccard > 0.3
