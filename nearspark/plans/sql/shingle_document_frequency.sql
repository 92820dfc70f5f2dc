SELECT shingle_id, count(DISTINCT doc_id) AS n_docs, count(*) AS n_rows FROM shingle_cells GROUP BY shingle_id
