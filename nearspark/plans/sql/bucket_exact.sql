WITH cur AS (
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
)
SELECT doc_id, band, bucket FROM buckets
