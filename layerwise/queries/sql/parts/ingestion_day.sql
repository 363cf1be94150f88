CAST(make_timestamp(epoch_us(_ingestion_timestamp_utc)) AS DATE)
