WITH votes AS (
    SELECT least(doc_a, doc_b) AS doc_a, greatest(doc_a, doc_b) AS doc_b, is_duplicate
    FROM dup_judgments WHERE doc_a <> doc_b
), consensus AS (
    SELECT doc_a, doc_b, count(is_duplicate) AS n_votes, count(*) FILTER (WHERE is_duplicate) AS n_yes
    FROM votes GROUP BY doc_a, doc_b
), labels AS (
    SELECT *, CASE WHEN n_yes * 2 > n_votes THEN true WHEN n_yes * 2 < n_votes THEN false END AS is_duplicate
    FROM consensus
), sets AS (
    SELECT DISTINCT doc_id, shingle_id FROM shingle_cells
), sizes AS (
    SELECT doc_id, count(*) AS n FROM sets GROUP BY doc_id
), overlap AS (
    SELECT l.doc_a, l.doc_b,
           (SELECT count(*) FROM sets x JOIN sets y ON x.shingle_id = y.shingle_id
             WHERE x.doc_id = l.doc_a AND y.doc_id = l.doc_b) AS n_common,
           coalesce(sa.n, 0) AS n_a, coalesce(sb.n, 0) AS n_b
    FROM labels l LEFT JOIN sizes sa ON sa.doc_id = l.doc_a LEFT JOIN sizes sb ON sb.doc_id = l.doc_b
), jac AS (
    SELECT doc_a, doc_b, n_common, n_a + n_b - n_common AS n_union,
           CASE WHEN n_a + n_b - n_common = 0 THEN 0.0 ELSE n_common::DOUBLE / (n_a + n_b - n_common) END AS jaccard
    FROM overlap
), labelled AS (
    SELECT j.jaccard AS t, l.is_duplicate AS y FROM jac j JOIN labels l USING (doc_a, doc_b) WHERE l.is_duplicate IS NOT NULL
), totals AS (
    SELECT count(*) AS n_pairs, count(*) FILTER (WHERE y) AS n_positive FROM labelled
), cands AS (
    SELECT DISTINCT t FROM labelled
), counts AS (
    SELECT c.t,
           (SELECT count(*) FROM labelled x WHERE x.y AND x.t >= c.t) AS tp,
           (SELECT count(*) FROM labelled x WHERE NOT x.y AND x.t >= c.t) AS fp
    FROM cands c
), scored AS (
    SELECT t AS threshold,
           CASE WHEN 2 * tp + fp + (n_positive - tp) = 0 THEN NULL ELSE 2.0 * tp / (2 * tp + fp + (n_positive - tp)) END AS f1,
           CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END AS precision,
           CASE WHEN n_positive = 0 THEN NULL ELSE tp::DOUBLE / n_positive END AS recall,
           n_pairs, n_positive
    FROM counts, totals
)
SELECT * FROM scored ORDER BY f1 DESC NULLS LAST, threshold LIMIT 1
