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
), coeffs AS (
    SELECT i,
           ('0x' || md5('a:42:' || i)[1:8])::BIGINT % 2147483646 + 1 AS a,
           ('0x' || md5('b:42:' || i)[1:8])::BIGINT % 2147483647 AS b
    FROM range(1, 101) t(i)
), sigs AS (
    SELECT s.doc_id, c.i AS row_id, min((c.a * (s.shingle_id % 2147483647) + c.b) % 2147483647) AS v
    FROM sets s JOIN coeffs c ON true
    GROUP BY ALL
), present AS (
    SELECT DISTINCT doc_id FROM sets
), eq AS (
    SELECT l.doc_a, l.doc_b,
           (SELECT count(*) FROM sigs x JOIN sigs y ON x.row_id = y.row_id AND x.v = y.v
             WHERE x.doc_id = l.doc_a AND y.doc_id = l.doc_b) AS n_equal
    FROM labels l
)
SELECT doc_a, doc_b,
       CASE WHEN doc_a IN (SELECT doc_id FROM present) AND doc_b IN (SELECT doc_id FROM present) THEN n_equal END AS n_equal,
       CASE WHEN doc_a IN (SELECT doc_id FROM present) AND doc_b IN (SELECT doc_id FROM present) THEN n_equal / 100.0 END AS estimate
FROM eq
