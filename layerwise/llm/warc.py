"""Read web archive (WARC) files into a DataFrame with one row per record."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from layerwise.llm.runtime import map_sliced, stage
from layerwise.operators.joins import apply_join_hint

_RECORD_PREFIX = b"WARC/1."
_RECORD_BOUNDARY = b"\r\n\r\n" + _RECORD_PREFIX
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Incrementally read and parse plain or gzipped WARC files. Plain files are splittable.

    A payload can contain the record delimiter, so an input split may start mid-record. Split files
    are scanned for such payloads first, and affected files are reassembled sequentially.
    """
    chunks = spark.read.text(path, lineSep=_RECORD_BOUNDARY.decode()).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length < _metadata.file_size AS is_split",
        "BINARY(value) AS record",
    )
    split_file_chunks = _add_header_and_block(
        chunks.filter("NOT endswith(file, '.gz') AND is_split")
    )
    fragmented_files = stage(
        split_file_chunks.filter("length(block) < size").select("file").distinct()
    )
    records = _reassemble_chunks(chunks)
    if not fragmented_files.isEmpty():
        fragmented_files = apply_join_hint(fragmented_files)
        ordered_chunks = (
            chunks.withColumn("place", monotonically_increasing_id())
            .join(fragmented_files, "file", "left_semi")
            .repartition("file")
            .sortWithinPartitions("file", "split", "place")
        )
        records = records.join(fragmented_files, "file", "left_anti").union(
            _reassemble_chunks(ordered_chunks)
        )
    return parse_records(records)


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse each binary `record` into its WARC fields and HTTP message.

    The output columns are `record_id`, `warc_type`, `url`, `captured_at`, `profile`, `refers_to`,
    `payload_digest`, `is_truncated`, `status`, `headers` and `payload`. Missing or malformed fields
    are null. Header names are lowercased, and the payload is returned as raw bytes.
    """
    return (
        _add_header_and_block(raw_df.select("record"))
        .selectExpr(
            "*",
            f"IF(startswith(block, BINARY('HTTP/')), {_header_block_sql('block')}, NULL) AS http",
        )
        .selectExpr(
            f"{_header_field_sql('WARC-Record-ID')} AS record_id",
            f"lower({_header_field_sql('WARC-Type')}) AS warc_type",
            f"btrim({_header_field_sql('WARC-Target-URI')}, '<>') AS url",
            f"try_cast({_header_field_sql('WARC-Date')} AS TIMESTAMP) AS captured_at",
            f"{_header_field_sql('WARC-Profile')} AS profile",
            f"{_header_field_sql('WARC-Refers-To')} AS refers_to",
            f"{_header_field_sql('WARC-Payload-Digest')} AS payload_digest",
            f"""nvl(length(block) < size, true) OR {_header_field_sql("WARC-Truncated")} IS NOT NULL
                AS is_truncated""",
            r"try_cast(regexp_extract(http, r'^\S+ (\d{3})\b') AS INT) AS status",
            r"""transform(
                regexp_extract_all(regexp_replace(http, r'\r\n[ \t]+', ' '), r'\n([^:\r]+:[^\r]*)'),
                line -> named_struct(
                    'name', lower(trim(substring_index(line, ':', 1))),
                    'value', btrim(substring(line, instr(line, ':') + 1), ' \t'))) AS headers""",
            "substring(block, nvl(octet_length(http) + 4, 0) + 1) AS payload",
        )
    )


def _header_block_sql(message_column: str) -> str:
    return rf"substring_index(STRING({message_column}), '\r\n\r\n', 1)"


def _header_field_sql(name: str) -> str:
    return rf"get(regexp_extract_all(head, r'\n(?i){name}:[ \t]*([^\r]*[^\s])'), 0)"


def _add_header_and_block(raw_df: DataFrame) -> DataFrame:
    """Add each `record`'s header (`head`), declared `size` and possibly truncated `block`."""
    return (
        raw_df.selectExpr("*", f"{_header_block_sql('record')} AS head")
        .selectExpr(
            "*", f"try_cast({_header_field_sql('Content-Length')} AS INT) AS size"
        )
        .selectExpr("*", "substring(record, octet_length(head) + 5, size) AS block")
    )


def _reassemble_chunks(chunks: DataFrame) -> DataFrame:
    return map_sliced(
        chunks.select("file", "record"),
        _iter_complete_records,
        "file string, record binary",
    )


def _iter_complete_records(parts: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Reassemble records that were split because their content contains the record delimiter."""
    pending_chunks = []
    remaining_bytes = 0
    current_file = None
    for batch in parts:
        files, records = [], []
        for file, chunk in zip(*batch.to_pydict().values()):
            if remaining_bytes > 0 and file == current_file:
                pending_chunks.append(chunk)
                remaining_bytes -= len(_RECORD_BOUNDARY) + len(chunk)
                continue
            if pending_chunks:
                files.append(current_file)
                records.append(_RECORD_BOUNDARY.join(pending_chunks))
            header = chunk.partition(b"\r\n\r\n")[0]
            length_match = _CONTENT_LENGTH.search(header)
            remaining_bytes = (
                len(header) + 4 + int(length_match[1]) - len(chunk)
                if length_match
                else 0
            )
            pending_chunks = [_RECORD_PREFIX + chunk.removeprefix(_RECORD_PREFIX)]
            current_file = file
        yield [files, records]
    if pending_chunks:
        yield [[current_file], [_RECORD_BOUNDARY.join(pending_chunks)]]
