"""Resolve a crawl's "not modified" revisit records to their original responses.

The rules for validators and headers follow RFC 9111, sections 3.2 and 4.3.4.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from layerwise.functions.sql import array_literal
from layerwise.llm.runtime import stage
from layerwise.operators.joins import prefilter_by_keys

# Headers that a 304 response may update; all others describe the stored payload or are hop-by-hop.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETERS = r"^(?i)(utm_\w+|gclid|fbclid)(=|$)"

# Bucket each URL's captures into periods of this length so they can be sorted across tasks.
PERIOD_SECONDS = 3600

_URL_PATTERN = r"^([a-zA-Z][\w+.-]*)://([^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
_IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200 AND NOT is_truncated"
_IS_REVISIT = """warc_type IN ('revisit', 'response') AND status = 304
    OR warc_type = 'revisit' AND endswith(profile, '/server-not-modified')"""
# Surrogate key that sorts by time and identifies a response even with a null or reused record id.
_CAPTURE_STRUCT = "struct(captured_at, xxhash64(record_id, url, payload_digest, headers, payload) AS hash)"
_DETAILS_STRUCT = (
    "struct(record_id, refers_to, payload_digest, nvl(headers, array()) AS headers)"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each not-modified record to the latest prior full response for its canonical URL.

    `records` has the output schema of `parse_records`. The `outcome` is `no_original`, `mismatch`
    (a validator conflicts with the response), `unvalidated` (only one side has validators) or
    `resolved`. Resolved rows get the response's `payload` and `headers`, with the permitted
    headers updated from the revisit.

    Returns one row per revisit, including duplicates. A null URL or timestamp matches no original.
    The response must be strictly earlier, and ties between responses are broken by hash. Empty and
    large payloads pass through unchanged, extra columns are ignored, and empty input gives no rows.
    """
    captures = stage(
        add_canonical_url(
            records.selectExpr(
                "url",
                "captured_at",
                f"IF({_IS_FULL_RESPONSE}, {_CAPTURE_STRUCT}, NULL) AS capture",
                f"IF({_IS_REVISIT}, {_DETAILS_STRUCT}, NULL) AS revisit",
            )
        )
    )
    latest_captures = stage(_as_of_join_captures(captures).dropna(subset="capture"))
    revisits = (
        captures.filter("revisit IS NOT NULL")
        .drop("capture")
        .join(latest_captures, ["canonical_url", "captured_at"], "left")
    )
    # Use inline(): Spark would push the filter below through a projection and re-parse each record.
    responses = records.filter(_IS_FULL_RESPONSE).selectExpr(
        f"inline(array(struct({_CAPTURE_STRUCT} AS capture, {_DETAILS_STRUCT} AS original, payload)))"
    )
    # When there are few revisits, prefiltering avoids shuffling unreferenced payloads.
    originals = prefilter_by_keys(responses, latest_captures, ["capture"])
    if (
        captures.dropna(subset="capture")
        .groupBy("capture")
        .count()
        .filter("count > 1")
        .count()
    ):
        originals = stage(originals.dropDuplicates(["capture"]))

    permitted_sql = array_literal(PERMITTED_HEADERS)
    updates_sql = (
        f"filter(revisit.headers, new -> array_contains({permitted_sql}, new.name))"
    )
    unchanged_sql = (
        "filter(original.headers, old -> NOT array_contains(updates.name, old.name))"
    )
    return (
        revisits.join(originals, "capture", "left")
        .selectExpr(
            "*", f"{_build_outcome_sql()} AS outcome", f"{updates_sql} AS updates"
        )
        .selectExpr(
            "revisit.record_id",
            "url",
            "canonical_url",
            "captured_at",
            "outcome",
            "original.record_id AS original_id",
            "capture.captured_at AS original_captured_at",
            f"IF(outcome = 'resolved', {unchanged_sql} || updates, NULL) AS headers",
            "IF(outcome = 'resolved', payload, NULL) AS payload",
        )
    )


def add_canonical_url(df: DataFrame) -> DataFrame:
    """Add a `canonical_url` column derived from `url`. URLs without a host are only trimmed.

    Lowercases the scheme and host, normalises percent-encoding, and sorts query parameters by
    name. Removes the default port, dot segments, tracking parameters and the fragment.
    """
    unescaped_sql = r"""array_join(transform(split(trim(row.url), r'(?=%\p{XDigit}{2})'), piece -> CASE
        WHEN NOT piece RLIKE r'^%\p{XDigit}{2}' THEN piece
        WHEN piece RLIKE r'^%(?i)(2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)'
            THEN STRING(unhex(substring(piece, 2, 2))) || substring(piece, 4)
        ELSE upper(left(piece, 3)) || substring(piece, 4) END), '')"""
    component_exprs = (
        f"regexp_extract(url, r'{_URL_PATTERN}', {group}) AS {name}"
        for group, name in enumerate(["scheme", "login", "host", "path", "query"], 1)
    )
    origin_sql = r"""regexp_replace(lower(scheme) || '://' || login || lower(host),
        r'^(?:(http:.*):80|(https:.*):443)$', '$1$2')"""
    path_sql = r"""array_join(aggregate(
        split(substring(regexp_replace(path, r'/\.\.?$', '$0/'), 2), '/'), array_repeat('', 0),
        (kept, segment) -> CASE segment WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
            ELSE array_append(kept, segment) END), '/')"""
    query_sql = f"""array_join(sort_array(transform(
        filter(split(query, '&'), pair -> pair <> '' AND NOT pair RLIKE r'{TRACKING_PARAMETERS}'),
        (pair, place) -> struct(substring_index(pair, '=', 1), place, pair AS pair))).pair, '&')"""
    rebuilt_sql = (
        f"concat_ws('?', {origin_sql} || '/' || {path_sql}, nullif({query_sql}, ''))"
    )
    canonical_sql = f"IF(host <> '', {rebuilt_sql}, url)"
    return (
        df.selectExpr("struct(*) AS row")
        .selectExpr("row", f"{unescaped_sql} AS url")
        .selectExpr("*", *component_exprs)
        .select(col("row").withField("canonical_url", expr(canonical_sql)).alias("row"))
        .select("row.*")
    )


def _as_of_join_captures(captures: DataFrame) -> DataFrame:
    """Return the latest prior full `capture` for each revisit URL and timestamp."""
    captures_by_time = stage(
        captures.dropna(subset=["canonical_url", "captured_at"])
        .groupBy("canonical_url", "captured_at")
        .agg(F.max("capture").alias("capture"), count("revisit").alias("revisits"))
        .selectExpr(
            "*", f"floor(unix_seconds(captured_at) / {PERIOD_SECONDS}) AS period"
        )
    )

    def prev_capture(*keys: str):
        window = Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
        return F.max("capture").over(window.rowsBetween(Window.unboundedPreceding, -1))

    periods = (
        captures_by_time.groupBy("canonical_url", "period")
        .agg(F.max("capture").alias("capture"))
        .select(
            "canonical_url",
            "period",
            prev_capture("canonical_url", "period").alias("carried"),
        )
    )
    return (
        captures_by_time.withColumn(
            "recent", prev_capture("canonical_url", "period", "captured_at")
        )
        .filter("revisits > 0")
        .join(periods, ["canonical_url", "period"])
        .selectExpr(
            "canonical_url", "captured_at", "coalesce(recent, carried) AS capture"
        )
    )


def _build_outcome_sql() -> str:
    """Build the SQL expression for `outcome`.

    ETags use weak comparison and take precedence over Last-Modified dates. The referenced record
    id and payload digest must also match when present.
    """

    def header_sql(side: str, name: str) -> str:
        return f"get(filter({side}.headers, each -> each.name = '{name}'), 0).value"

    sides = ("revisit", "original")
    etags = [f"regexp_replace({header_sql(side, 'etag')}, '^W/', '')" for side in sides]
    dates = [header_sql(side, "last-modified") for side in sides]
    is_match_sql = f"""least(coalesce({" = ".join(etags)}, {" = ".join(dates)}),
        revisit.refers_to = original.record_id, revisit.payload_digest = original.payload_digest)"""
    return f"""IF(capture IS NULL, 'no_original', CASE {is_match_sql}
        WHEN true THEN 'resolved' WHEN false THEN 'mismatch'
        ELSE IF(coalesce({", ".join(etags + dates)}) IS NULL, 'resolved', 'unvalidated') END)"""
