WITH versions AS (
    SELECT DISTINCT doc_id, fetched_at, coalesce(body, '') AS body FROM corpus_docs
), toks AS (
    SELECT doc_id, fetched_at, regexp_extract_all(body, '[^ \t\r\n]+') AS t FROM versions
), sets AS (
    SELECT doc_id, fetched_at,
           list_distinct(CASE WHEN len(t) = 0 THEN []::VARCHAR[]
                WHEN len(t) < 3 THEN [array_to_string(t, ' ')]
                ELSE list_transform(range(1, len(t) - 1), lambda i: array_to_string(t[i:i + 2], ' ')) END) AS s
    FROM toks
), steps AS (
    SELECT doc_id, fetched_at, lag(fetched_at) OVER w AS previous_fetched_at,
           len(s) AS n_new, len(lag(s) OVER w) AS n_old, len(list_intersect(s, lag(s) OVER w)) AS n_common
    FROM sets WINDOW w AS (PARTITION BY doc_id ORDER BY fetched_at)
)
SELECT doc_id, fetched_at, previous_fetched_at, n_new - n_common AS n_added, n_old - n_common AS n_removed,
       CASE WHEN n_new + n_old = 0 THEN 0.0 ELSE n_common::DOUBLE / (n_new + n_old - n_common) END AS jaccard
FROM steps WHERE previous_fetched_at IS NOT NULL
