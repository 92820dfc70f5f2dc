SELECT DISTINCT doc_id, origin, lang, body, fetched_at, ingested_at FROM corpus_docs
