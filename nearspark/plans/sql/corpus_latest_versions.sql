WITH cur AS (
    SELECT doc_id, origin, lang, body, fetched_at, ingested_at
    FROM corpus_docs
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC) = 1
)
SELECT * FROM cur
