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
keys AS (
    SELECT doc_id, (row_id - 1) // 5 + 1 AS band,
           string_agg(CAST(signature AS VARCHAR), '' ORDER BY row_id) AS band_key
    FROM sigs GROUP BY ALL
), m0 AS (
    SELECT doc_id, band,
           (list_reduce(list_transform(string_split(band_key, ''), lambda x: CAST(x AS BIGINT)),
                        lambda acc, d: (acc * 10 + d) % 101, 0) + 20) % 101 AS bucket
    FROM keys
), members AS (
    SELECT band, bucket, list(doc_id ORDER BY doc_id) AS doc_ids, count(*) AS n FROM m0 GROUP BY ALL
)
SELECT array_to_string(doc_ids, ';') AS doc_ids, count(*) AS n_buckets FROM members WHERE n >= 2 GROUP BY 1
