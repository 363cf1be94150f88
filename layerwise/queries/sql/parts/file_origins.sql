-- Per file, its distinct records by the first file that holds them.
(SELECT _source_file, origin_file, count(*) AS shared_records,
        count(*) / sum(count(*)) OVER (PARTITION BY _source_file) AS shared_share
 FROM (SELECT _source_file, min(_source_file) OVER (PARTITION BY ${columns}) AS origin_file
       FROM (SELECT DISTINCT _source_file, ${columns} FROM ${typed_bronze}))
 GROUP BY _source_file, origin_file)
