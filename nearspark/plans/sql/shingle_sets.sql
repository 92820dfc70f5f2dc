SELECT doc_id, list(DISTINCT shingle_id ORDER BY shingle_id) AS shingle_ids, count(DISTINCT shingle_id) AS n_shingles
FROM shingle_cells GROUP BY doc_id
