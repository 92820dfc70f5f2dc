WITH RECURSIVE labels AS (
    SELECT doc_a, doc_b, is_duplicate FROM (
WITH votes AS (
    SELECT least(doc_a, doc_b) AS doc_a, greatest(doc_a, doc_b) AS doc_b, is_duplicate
    FROM dup_judgments WHERE doc_a <> doc_b
), consensus AS (
    SELECT doc_a, doc_b, count(is_duplicate) AS n_votes, count(*) FILTER (WHERE is_duplicate) AS n_yes
    FROM votes GROUP BY doc_a, doc_b
), labels AS (
    SELECT *, CASE WHEN n_yes * 2 > n_votes THEN true WHEN n_yes * 2 < n_votes THEN false END AS is_duplicate
    FROM consensus
)
SELECT doc_a, doc_b, n_votes, n_yes, is_duplicate FROM labels
    ) WHERE is_duplicate IS NOT NULL
), edges AS (
    SELECT doc_a AS src, doc_b AS dst FROM labels WHERE is_duplicate UNION SELECT doc_b, doc_a FROM labels WHERE is_duplicate
), reach(src, dst) AS (
    SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
), clusters AS (
    SELECT src AS doc_id, least(src, min(dst)) AS cluster_id FROM reach GROUP BY src
), conflicts AS (
    SELECT doc_a AS doc_id, doc_b AS other FROM labels WHERE NOT is_duplicate UNION SELECT doc_b, doc_a FROM labels WHERE NOT is_duplicate
)
SELECT c.doc_id, c.cluster_id,
       (SELECT count(*) FROM clusters x WHERE x.cluster_id = c.cluster_id) AS n_docs,
       (SELECT count(*) FROM conflicts f JOIN clusters x ON x.doc_id = f.other
         WHERE f.doc_id = c.doc_id AND x.cluster_id = c.cluster_id) AS n_conflicts
FROM clusters c
