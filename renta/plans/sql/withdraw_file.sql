, placed AS (
    SELECT d.*, o.file_rank, o.outcome FROM added_declarations d JOIN outcomes o ON o.line_id = d.line_id
),
next_lines AS (
    SELECT o.*, row_number() OVER (PARTITION BY o.rfc, o.yr ORDER BY o.file_rank, o.line_id) AS turn
    FROM outcomes o JOIN placed p ON p.rfc_anon = o.rfc AND p.ejercicio = o.yr AND p.file_rank = 1
    WHERE o.file_rank > 1 AND NOT o.rejected
)
SELECT line_id, file_id, rfc_anon, ejercicio, 'removed' AS change, outcome, id_declaracion FROM placed WHERE file_rank = 1
UNION ALL
SELECT line_id, file_id, rfc, yr, 'admitted', CASE WHEN rule_errors = 0 THEN 'valid' ELSE 'invalid' END,
       greatest((SELECT max(id_declaracion) FROM stored_returns), (SELECT coalesce(max(id_declaracion), 0) FROM placed WHERE file_rank > 1))
           + row_number() OVER (ORDER BY file_rank, line_id)
FROM next_lines WHERE turn = 1
