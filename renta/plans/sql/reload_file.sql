, remaining AS (
    SELECT id_declaracion FROM stored_returns UNION ALL SELECT id_declaracion FROM added_declarations d JOIN files f ON f.file_id = d.file_id WHERE f.file_rank > 1
),
first_logged AS (SELECT line_id, arg_min(codigoerror, seq) AS code, count(*) AS n FROM logged GROUP BY line_id)
SELECT o.line_id, o.outcome,
       (SELECT max(id_declaracion) FROM remaining) + d.id_declaracion - (SELECT coalesce(max(id_declaracion), 0) FROM stored_returns) AS id_declaracion,
       coalesce(g.n, 0) AS n_errors, g.code AS first_error
FROM outcomes o
LEFT JOIN added_declarations d ON d.line_id = o.line_id
LEFT JOIN first_logged g ON g.line_id = o.line_id
WHERE o.file_rank = 1
