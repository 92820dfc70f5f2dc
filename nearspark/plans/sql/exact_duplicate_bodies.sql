WITH cur AS (
    SELECT doc_id, origin, lang, body, fetched_at, ingested_at
    FROM corpus_docs
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC) = 1
)
SELECT list(doc_id ORDER BY doc_id) AS doc_ids, count(*) AS n_docs
FROM cur WHERE body IS NOT NULL AND NOT regexp_full_match(body, '[ \t\r\n]*')
GROUP BY body HAVING count(*) >= 2
