(SELECT *, ${reason} AS reason, ${is_first} AS is_kept FROM ${typed_bronze})
