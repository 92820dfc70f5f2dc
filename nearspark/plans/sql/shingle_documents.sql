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
)
SELECT doc_id, shingle_id FROM shingles
