SELECT doc_id, shingle_id FROM shingle_cells WHERE doc_id BETWEEN 0 AND 228
