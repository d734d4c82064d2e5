SELECT file_id, logid, estadogeneral, totalregistrosarchivo, registrosprocesados, registrosvalidoscargados, registrosinvalidos FROM closed_runs
