WITH rows AS (
    SELECT DISTINCT doc_id, fetched_at, ingested_at FROM corpus_docs
), flagged AS (
    SELECT r.doc_id, r.fetched_at, max(e.fetched_at) AS newer_fetched_at
    FROM rows r JOIN rows e
      ON e.doc_id = r.doc_id AND e.fetched_at > r.fetched_at AND e.ingested_at < r.ingested_at
    GROUP BY r.doc_id, r.fetched_at
)
SELECT f.doc_id, f.fetched_at, f.newer_fetched_at,
       (epoch_us(r.ingested_at) - epoch_us(n.ingested_at)) / 1e6 AS delay
FROM flagged f
JOIN rows r ON r.doc_id = f.doc_id AND r.fetched_at = f.fetched_at
JOIN rows n ON n.doc_id = f.doc_id AND n.fetched_at = f.newer_fetched_at
