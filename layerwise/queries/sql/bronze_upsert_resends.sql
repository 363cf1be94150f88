SELECT * FROM ${upserted_bronze}
