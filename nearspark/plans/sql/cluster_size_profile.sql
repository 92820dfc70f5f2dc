WITH RECURSIVE cur AS (
    SELECT doc_id, origin, lang, body, fetched_at, ingested_at
    FROM corpus_docs
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC) = 1
),
toks AS (
    SELECT doc_id, regexp_extract_all(coalesce(body, ''), '[^ \t\r\n]+') AS t FROM cur
), shingled AS (
    SELECT doc_id,
           CASE WHEN len(t) = 0 THEN []::VARCHAR[]
                WHEN len(t) < 3 THEN [array_to_string(t, ' ')]
                ELSE list_transform(range(1, len(t) - 1), lambda i: array_to_string(t[i:i + 2], ' ')) END AS s
    FROM toks
), shingle_rows AS (
    SELECT doc_id, unnest(s) AS x FROM shingled
), shingles AS (
    SELECT DISTINCT doc_id, ('0x' || md5(x)[1:15])::BIGINT AS shingle_id FROM shingle_rows
),
sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS doc_a, y.doc_id AS doc_b, count(*) AS n_common
    FROM shingles x JOIN shingles y ON x.shingle_id = y.shingle_id AND x.doc_id < y.doc_id
    GROUP BY ALL
), scored AS (
    SELECT doc_a, doc_b, n_common::DOUBLE / (sa.n + sb.n - n_common) AS jaccard
    FROM common JOIN sizes sa ON sa.doc_id = doc_a JOIN sizes sb ON sb.doc_id = doc_b
), truth AS (
    SELECT * FROM scored WHERE jaccard > 0.3
),
edges AS (
    SELECT doc_a AS src, doc_b AS dst FROM truth UNION SELECT doc_b, doc_a FROM truth
), reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
), clusters AS (
    SELECT src AS doc_id, least(src, min(dst)) AS cluster_id FROM reach GROUP BY src
)
SELECT n_docs, count(*) AS n_clusters FROM (SELECT cluster_id, count(*) AS n_docs FROM clusters GROUP BY cluster_id) GROUP BY n_docs
