SELECT origin, date_trunc('hour', fetched_at) AS window_start,
       count(DISTINCT (doc_id, fetched_at)) AS n_fetches, count(DISTINCT doc_id) AS n_docs
FROM corpus_docs
GROUP BY origin, date_trunc('hour', fetched_at)
