WITH cells AS (
    SELECT matrix_id, row_id, unnest(string_split(line, ',')) AS cell,
           generate_subscripts(string_split(line, ','), 1) - 1 AS col_id
    FROM matrix_lines
)
SELECT matrix_id, col_id, string_agg(cell, ';' ORDER BY row_id) AS cells
FROM cells GROUP BY matrix_id, col_id
