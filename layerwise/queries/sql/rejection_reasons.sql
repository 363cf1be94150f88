SELECT _source_file, _source_row_number, ${reason} AS _rejection_reason FROM ${typed_rows}
