WITH docs AS (SELECT doc_id, text FROM documents),
toks AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t\r\n]+') AS t FROM docs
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
coeffs AS (
    SELECT i,
           ('0x' || md5('a:42:' || i)[1:8])::BIGINT % 2147483646 + 1 AS a,
           ('0x' || md5('b:42:' || i)[1:8])::BIGINT % 2147483647 AS b
    FROM range(1, 101) t(i)
), sigs AS (
    SELECT s.doc_id, c.i AS row_id, min((c.a * (s.shingle_id % 2147483647) + c.b) % 2147483647) AS signature
    FROM shingles s JOIN coeffs c ON true
    GROUP BY ALL
),
buckets AS (
    SELECT doc_id, (row_id - 1) // 5 + 1 AS band,
           ('0x' || md5(string_agg(CAST(signature AS VARCHAR), ',' ORDER BY row_id))[1:15])::BIGINT AS bucket
    FROM sigs GROUP BY ALL
),
cands AS (
    SELECT x.doc_id AS doc_a, y.doc_id AS doc_b, count(DISTINCT x.band) AS n_bands
    FROM buckets x JOIN buckets y ON x.band = y.band AND x.bucket = y.bucket AND x.doc_id < y.doc_id
    GROUP BY ALL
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
)
SELECT c.doc_a, c.doc_b, c.n_bands, floor(s.jaccard * 100 + 0.5) / 100 AS similarity
FROM cands c JOIN scored s USING (doc_a, doc_b) WHERE s.jaccard > 0.3
