SELECT c.file_id, c.lines, c.valid, c.invalid, c.duplicate, c.rejected,
       r.registrosvalidoscargados, r.registrosinvalidos,
       c.lines = c.valid + c.invalid + c.duplicate + c.rejected AND r.registrosvalidoscargados = c.valid
           AND r.registrosinvalidos = c.invalid + c.duplicate + c.rejected AS balanced
FROM run_counts c JOIN closed_runs r ON r.file_id = c.file_id
