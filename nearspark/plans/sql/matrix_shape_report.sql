WITH sized AS (
    SELECT matrix_id, row_id, len(string_split(line, ',')) AS n_cells,
           len(list_filter(string_split(line, ','), lambda c: c = '')) AS n_empty
    FROM matrix_lines
)
SELECT matrix_id, count(*) AS n_lines, min(n_cells) AS min_cells, max(n_cells) AS max_cells,
       sum(n_empty) AS n_empty, min(n_cells) <> max(n_cells) AS ragged,
       max(row_id) - min(row_id) + 1 - count(*) AS n_gaps
FROM sized GROUP BY matrix_id
