SELECT * FROM ${typed_rows} QUALIFY ${is_first}
