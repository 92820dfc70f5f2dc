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
