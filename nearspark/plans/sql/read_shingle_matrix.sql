SELECT doc_id, shingle_id FROM shingle_cells
